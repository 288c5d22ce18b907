"""heldout: next-word trigram models by two-fold deleted estimation, on Spark.

Raw corpus lines (or raw documents) are cleaned, split reproducibly into two folds
and counted per trigram; every trigram is scored from the frequency classes of its
counts in the two folds, and the model answers "which words most likely follow this
word pair?". Every step is a DataFrame job that Spark plans and distributes.

Modules:

- ``heldout.functions``  column expressions: field parsing, alphabets, folds, text layouts
- ``heldout.operators``  DataFrame operators: cleaning, counting, estimation, ranking, reports
- ``heldout.sources``    corpus readers and the stage tables' text layouts (read and write)
- ``heldout.plans``      end-to-end jobs that write every stage of a build
- ``heldout.streaming``  counts, model and cleaning reports kept current as corpus files land
- ``heldout.cli``        command line for ``spark-submit``
- ``heldout.workspace``  run folders under the session's checkpoint location, written tables
"""

__version__ = "0.1.0"
