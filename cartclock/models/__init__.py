"""Fitted models: encoders, clustering, outlier detectors and pick-time regressors."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors don't need cartclock installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NothingToLearnError(ValueError):
    """Raised when the training data has too few rows or too little variation to fit a model."""
