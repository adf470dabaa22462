"""Exceptions raised when a job's input is missing or invalid."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# A Spark action can raise either type, depending on whether PySpark recognizes the JVM exception.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class JobError(Exception):
    """A job cannot process its input data."""


class MissingInputError(JobError):
    """A required file, table or column is missing, empty or unreadable."""


class MalformedInputError(MissingInputError):
    """A file has invalid quoting or malformed rows, so the entire file is rejected."""


class TrainingError(JobError):
    """The requested model cannot be fitted on the training data."""
