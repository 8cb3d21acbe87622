"""Deterministic ids as column expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of file-tree node ids: the version-5 UUID of 'runtime' in the DNS namespace.
FILE_NODE_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_DNS, "runtime")


def uuid5(name: Column, namespace: uuid.UUID = FILE_NODE_NAMESPACE) -> Column:
    """RFC 4122 version-5 UUID of a text in a namespace, lower-case hex:
    SHA-1 of namespace bytes + UTF-8 name, with version and variant bits set.
    Computed with built-in functions, so ids are made inside the JVM."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    nibble = F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
    variant = F.lower(F.hex(nibble.bitwiseAND(F.lit(3)).bitwiseOR(F.lit(8))))
    hexed = F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-"),
        F.lit("5"), F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12))
    return F.when(name.isNotNull(), hexed)
