"""Operators for preparing text corpora: near-duplicate and repeated-passage removal,
benchmark decontamination, language and quality models, fingerprints, URL and license
filters, token counts and source mixing.

Every operator takes DataFrames and returns DataFrames. Spark partitions, shuffles and joins
the rows; per-document text work runs in Arrow batches with numpy, or in native expressions
where the module says so.
"""
