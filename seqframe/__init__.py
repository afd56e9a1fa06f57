"""seqframe: DataFrame jobs for the data work around text sequence models.

The package cleans corpora, builds character and subword vocabularies, cuts
next-character training samples, assigns repeatable splits and batches,
scores and generates text with small saved models, and turns training logs
into epoch metrics.  Everything is expressed with the PySpark DataFrame API so
that Catalyst plans it and the work spreads over a cluster.

Layout:
    functions/  column expressions (text cleaning, hashing, vector maths)
    operators/  DataFrame -> DataFrame building blocks
    sources/    readers and validators for the input tables
    plans/      named jobs over a folder of tables, one function per job
    streaming/  Structured Streaming versions of the ingest and metric jobs
"""

__version__ = "0.1.0"
