"""Spark session configuration for corpus jobs."""

import warnings

from pyspark.sql import SparkSession

# Spark redacts configs with "secret" in their name wherever it lists them.
PSEUDONYM_SECRET_CONF = "spark.kickstand.pseudonymSecret"

_INSECURE_DEFAULT_KEY = "public key for trial runs"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is unset: anyone can undo the pseudonyms.",
            stacklevel=2,
        )
    return key or _INSECURE_DEFAULT_KEY
