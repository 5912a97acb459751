"""Salted hashing for pseudonymising identifiers."""

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Salt:
    """A hashing secret that is hidden from ``repr`` and query plans, and therefore from Spark's logs.

    An identifier's hash is the lower-case hex SHA-256 of its UTF-8 text followed by the secret.
    """

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("the salt must not be empty")
        self._secret = secret

    @classmethod
    def from_environment(cls, env_var: str) -> "Salt":
        if not os.environ.get(env_var):
            raise ValueError(
                f"set the environment variable {env_var} to the hashing salt"
            )
        return cls(os.environ[env_var])

    def __repr__(self) -> str:
        return "Salt(<hidden>)"

    def hasher(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Return a function that hashes a string column. Nulls are preserved; empty strings are hashed."""
        # Use a local relation because its rows, unlike literals, are never printed in query plans.
        secret = spark.sql("VALUES (string(?))", [self._secret.encode()]).scalar()
        return lambda column: F.sha2(F.concat(column, secret), 256)

    def digest(self, identifier: str) -> str:
        """Return the salted hash of a single identifier."""
        return hashlib.sha256((identifier + self._secret).encode()).hexdigest()

    def is_filled(self, hash_column: str) -> Column:
        """Check whether a hash was computed from a non-null, non-empty identifier."""
        return F.col(hash_column) != self.digest("")
