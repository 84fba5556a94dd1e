"""Spark-native toolkit for tables whose label has a rare class, such as fraud among card payments.

The package cleans and profiles a labelled table, splits it reproducibly, adds rare-class rows by
neighbour interpolation (SMOTE) or from a fitted Gaussian-copula generator, scores how closely
generated rows resemble real ones, and measures whether they help a classifier on held-out rows.
Every operator takes and returns Spark DataFrames; only small statistics reach the driver.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Arrow batches are shipped with their code, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
