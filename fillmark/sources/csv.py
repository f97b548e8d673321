"""Fill deliveries as header CSV files, read and written losslessly with the fill schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillmark.schemas import FILLS

# Timestamp formats with microseconds and an explicit offset for instants, so a
# round trip keeps every value whatever the session time zone.
_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _options():
    return {
        "header": "true",
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _NTZ_FORMAT,
        "timestampFormat": _TS_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "quoteAll": "false",
        "escape": '"',
        "multiLine": "true",
    }


# Nulls are written as nothing and empty text as two quotes. The reader turns a field without content
# into its null value, which must differ from empty text to be told from it.
_WRITTEN = {"nullValue": "", "emptyValue": '""'}
_READ = {"nullValue": "\0", "emptyValue": ""}


def write_fills_csv(fills: DataFrame, path: str) -> None:
    fills.select(*FILLS.fieldNames()).write.options(**_options(), **_WRITTEN).mode("errorifexists").csv(path)


def read_fills_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV fills with the fill schema; a value that does not fit fails the read."""
    return spark.read.schema(FILLS).options(**_options(), **_READ).option("mode", "FAILFAST").option("enforceSchema", "false").csv(path)
