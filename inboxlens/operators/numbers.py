"""Phone numbers in one format, so that split conversations merge and saved names are found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.phones import number_kind, unified_number


def with_unified_numbers(table: DataFrame) -> DataFrame:
    """The table with every ``phone_number`` in its unified form."""
    return table.withColumn("phone_number", unified_number(F.col("phone_number")))


def number_formats(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every non-null number of either table as stored, with its kind, unified form and rows."""
    one, none = F.lit(1), F.lit(0)
    stored = (messages.select("phone_number", one.alias("log"), none.alias("book"))
              .unionByName(contacts.select("phone_number", none.alias("log"), one.alias("book")))
              .where(F.col("phone_number").isNotNull()))
    return (stored.groupBy("phone_number")
            .agg(F.sum("log").alias("log_rows"), F.sum("book").alias("contact_rows"))
            .select("phone_number", number_kind(F.col("phone_number")).alias("kind"),
                    unified_number(F.col("phone_number")).alias("unified"), "log_rows", "contact_rows"))
