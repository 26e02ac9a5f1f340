"""Schemas, enum values and ingest statuses shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Site that serves the sample files; a task path is appended to it unchanged.
DEFAULT_BASE_URL = "http://samples.mirror.example"

# Catalog enums (stored as strings, checked with isin).
FILE_TYPES = ("DLL", "EXE")
ARCHITECTURES = ("x32", "x64")
LABELS = ("malicious", "clean")

# PE machine codes that map to a catalog architecture.
MACHINE_I386 = 0x014C
MACHINE_AMD64 = 0x8664
MACHINE_ARM64 = 0xAA64

# Largest value of the signed 32-bit size column.
MAX_SIGNED_INT32 = 2**31 - 1

# Ingest outcomes, in the order they are tested: a path gets the first that applies.
STATUS_INVALID_PATH = "invalid_path"
STATUS_DUPLICATE = "duplicate"
STATUS_DOWNLOAD_ERROR = "download_error"
STATUS_PARSE_ERROR = "parse_error"
STATUS_UNSUPPORTED_ARCH = "unsupported_architecture"
STATUS_SIZE_OVERFLOW = "size_overflow"
STATUS_INVALID_TYPE = "invalid_type"
STATUS_STORED = "stored"

STATUSES = (
    STATUS_INVALID_PATH,
    STATUS_DUPLICATE,
    STATUS_DOWNLOAD_ERROR,
    STATUS_PARSE_ERROR,
    STATUS_UNSUPPORTED_ARCH,
    STATUS_SIZE_OVERFLOW,
    STATUS_INVALID_TYPE,
    STATUS_STORED,
)

METADATA_COLUMNS = (
    "path",
    "size",
    "type",
    "architecture",
    "number_of_imports",
    "number_of_exports",
    "malicious_type",
)

CATALOG_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("path", StringType(), False),
        StructField("size", IntegerType(), False),
        StructField("type", StringType(), False),
        StructField("architecture", StringType(), True),
        StructField("number_of_imports", IntegerType(), False),
        StructField("number_of_exports", IntegerType(), False),
        StructField("malicious_type", StringType(), False),
    ]
)

CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)

# A queued task file: headerless CSV with one nullable string column.
TASK_SCHEMA = StructType([StructField("path", StringType(), True)])
