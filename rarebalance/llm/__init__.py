"""Operators for preparing text corpora that language models are trained on.

Every operator takes DataFrames with an id and a text column and returns a DataFrame; the functions
that take ``(spark, data_dir)`` run an operator over the stored ``documents`` table. Columns other
than those an operator names are ignored, so extra or clashing names cannot disturb it.
"""
