"""Command line for the corpus jobs, for use with ``spark-submit``.

    spark-submit --py-files heldout.zip heldout/cli.py build   --lines IN --out RUN
    spark-submit --py-files heldout.zip heldout/cli.py resume  --counts IN --out RUN
    spark-submit --py-files heldout.zip heldout/cli.py update  --counts IN --lines NEW --out RUN
    spark-submit --py-files heldout.zip heldout/cli.py documents --docs IN --out RUN
    spark-submit --py-files heldout.zip heldout/cli.py lookup  --model RUN/model.txt --pair "w1 w2" --pair "w3 w4"
    spark-submit --py-files heldout.zip heldout/cli.py stream  --landing DIR --state DIR --checkpoint DIR

Inputs are Parquet: corpus lines (``seq_key, line, shard, landed_at``), stored
counts lines (``path, line``) or documents (``doc_id, text``); ``build --sequence-files``
reads a corpus as its provider ships it, and ``resume --counts-text`` the counts text of an
earlier build. Every output goes under the ``--out`` folder; ``lookup`` prints the likeliest next
words of each word pair, and ``stream`` keeps running until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from heldout.functions.alphabets import HEBREW, UNICODE_LETTERS
from heldout.operators import ranking
from heldout.plans import build, resume
from heldout.sources import stage_text
from heldout.streaming import landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="heldout", description="Deleted-estimation trigram models on Spark")
    sub = parser.add_subparsers(dest="job", required=True)

    b = sub.add_parser("build", help="raw corpus lines to every stage and a sorted model file")
    corpus = b.add_mutually_exclusive_group(required=True)
    corpus.add_argument("--lines")
    corpus.add_argument("--sequence-files")
    b.add_argument("--out", required=True)
    b.add_argument("--seed", type=int, default=42)
    b.add_argument("--alphabet", default=HEBREW, help="character class of allowed letters")
    b.add_argument("--on-malformed", default="quarantine", choices=build.MALFORMED_POLICIES)

    r = sub.add_parser("resume", help="stored counts files to classes, pooled table and sorted model")
    stored = r.add_mutually_exclusive_group(required=True)
    stored.add_argument("--counts")
    stored.add_argument("--counts-text")
    r.add_argument("--out", required=True)

    u = sub.add_parser("update", help="stored counts plus new corpus lines, rescored")
    u.add_argument("--counts", required=True)
    u.add_argument("--lines", required=True)
    u.add_argument("--out", required=True)
    u.add_argument("--seed", type=int, default=42)

    d = sub.add_parser("documents", help="raw documents to a model and its top continuations")
    d.add_argument("--docs", required=True)
    d.add_argument("--out", required=True)
    d.add_argument("--seed", type=int, default=42)
    d.add_argument("--k", type=int, default=ranking.DEFAULT_K)

    q = sub.add_parser("lookup", help="likeliest next words of word pairs, from a published model file")
    q.add_argument("--model", required=True)
    q.add_argument("--pair", action="append", required=True, help="two words with one space between them")
    q.add_argument("--k", type=int, default=ranking.DEFAULT_K)

    s = sub.add_parser("stream", help="keep counts (and optionally the model) current as files land")
    s.add_argument("--landing", required=True)
    s.add_argument("--state", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--refresh-model", action="store_true")
    s.add_argument("--files-per-batch", type=int, default=None)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"heldout-{args.job}").getOrCreate()

    if args.job == "build" and args.sequence_files:
        build.model_from_sequence_files(spark, args.sequence_files, args.out, args.alphabet, args.seed, args.on_malformed)
    elif args.job == "build":
        lines = spark.read.parquet(args.lines)
        build.build_corpus_model(lines, args.out, args.alphabet, args.seed, args.on_malformed)
    elif args.job == "resume" and args.counts_text:
        resume.resume_from_counts_text(spark, args.counts_text, args.out)
    elif args.job == "resume":
        build.resume_from_counts(spark.read.parquet(args.counts), args.out)
    elif args.job == "update":
        result = build.incremental_model_update(
            spark.read.parquet(args.counts), spark.read.parquet(args.lines), args.out, seed=args.seed
        )
        build.export_scoring_stages(result)
    elif args.job == "documents":
        result = build.build_documents_model(spark.read.parquet(args.docs), args.out, UNICODE_LETTERS, args.seed)
        ranking.top_next_words(result.model, args.k, f"{args.out}/ranking").write.parquet(f"{args.out}/top_next_words")
    elif args.job == "lookup":
        wrong = [p for p in args.pair if p.count(" ") != 1]
        if wrong:
            parser.error(f"not two words with one space between them: {wrong[0]!r}")
        pairs = spark.createDataFrame([tuple(p.split(" ")) for p in args.pair], "w1 string, w2 string")
        found = ranking.predict_next_words(stage_text.read_model_text(spark, args.model), pairs, args.k)
        for r in found.orderBy("w1", "w2", "rank").collect():  # k rows at most for each pair that was typed
            print(r["w1"], r["w2"], r["w3"], r["prob"], sep="\t")
    elif args.job == "stream":
        query = landing.start_landing_stream(
            spark,
            args.landing,
            args.state,
            args.checkpoint,
            files_per_batch=args.files_per_batch,
            refresh_model=args.refresh_model,
            available_now=False,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
