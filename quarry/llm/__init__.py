"""Operators that prepare text for training language models, one module per operator.

Each module has a general operator over DataFrames and a job ``(spark, data_dir)`` that
applies it to the whole ``documents`` table.
"""
