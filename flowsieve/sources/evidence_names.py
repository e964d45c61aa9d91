"""File naming and the report template for evidence exports."""

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Export file names and report template. Placeholders are the scan target and the threat count.
EVIDENCE_NAME = "anomalies_%s.csv"
REPORT_NAME = "security_report.txt"
REPORT_TEXT = "AI Analysis Report\nTarget: %s\nThreats: %s"

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def safe_file_name(name: str) -> str:
    """Sanitize a file name to prevent path traversal and globbing, and cap its byte length."""
    sanitized = re.sub(r"[][/\\:{}*?\x00-\x1f]", "_", name).encode()
    if len(sanitized) > MAX_NAME_BYTES:
        sanitized = sanitized[: MAX_NAME_BYTES // 2] + sanitized[-MAX_NAME_BYTES // 2 :]
    return sanitized.decode(errors="ignore")


def safe_file_name_column(names: Column) -> Column:
    """Apply `safe_file_name` to a column using an Arrow UDF."""

    @F.arrow_udf("string")
    def sanitize_names(batch: pa.Array) -> pa.Array:
        return pa.array(map(safe_file_name, batch.to_pylist()), batch.type)

    return sanitize_names(names)
