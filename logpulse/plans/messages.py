"""What log messages say, apart from the ids and numbers in them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.columns import ERROR_LEVEL, as_col, is_error
from logpulse.operators.sizing import materialize
from logpulse.sources.files import write_run_folder
from logpulse.sources.tables import read_log_items

UUID = "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
# Stands in a template for words that vary.
VARIES = "<*>"


def first_line(text) -> Column:
    return F.substring_index(as_col(text), "\n", 1)


def message_pattern(text) -> Column:
    """The first line of a message with each UUID as ``<id>`` and each number as ``<n>``, without white space around it."""
    ids = F.regexp_replace(first_line(text), UUID, "<id>")
    return F.btrim(F.regexp_replace(ids, "[0-9]+", "<n>"), F.lit(" \t\r"))


def error_message_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR messages grouped by their pattern: how common, on how many hosts, and when first and last seen."""
    errors = read_log_items(spark, folder).where(F.col("level") == ERROR_LEVEL)
    return errors.groupBy(message_pattern("text").alias("pattern")).agg(
        F.count("*").alias("rows"), F.count_distinct("host").alias("hosts"), F.min("received").alias("first_received"), F.max("received").alias("last_received")
    )


def message_words(text) -> Column:
    """The words of a message's first line."""
    return F.filter(F.split(first_line(text), "[ \t\r]+"), lambda w: w != "")


def learn_words(items: DataFrame, share: float = 0.005) -> DataFrame:
    """The words that belong to the wording of messages: ``n_words`` and ``known``, an array of words for each place.

    A word is known at its place if at least ``share`` of all items have as many words and the same one there.  So
    there are at most 1 / ``share`` of them for each place of the average message.
    """
    least = F.lit(Decimal(str(share))) * items.count()
    words = items.select(message_words("text").alias("words")).select(F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
    known = words.groupBy("n_words", "place", "word").count().where(F.col("count") >= least)
    places = known.groupBy("n_words", "place").agg(F.collect_list("word").alias("known"))
    by_place = F.map_from_entries(F.collect_list(F.struct("place", "known")))
    return places.groupBy("n_words").agg(by_place.alias("by_place")).select(
        "n_words", F.transform(F.sequence(F.lit(0), F.col("n_words") - 1), lambda i: F.try_element_at("by_place", i)).alias("known")
    )


def with_template(items: DataFrame, known: DataFrame, text: str = "text", to: str = "template") -> DataFrame:
    """``items`` with their template: the known words of the first line, and ``<*>`` for each other one."""
    rows = items.withColumn("_words", message_words(text))
    few = F.broadcast(known.select(F.col("n_words").alias("_n"), F.col("known").alias("_known")))
    rows = rows.join(few, F.size("_words") == F.col("_n"), "left")
    template = F.array_join(F.transform("_words", lambda w, i: F.when(F.array_contains(F.get("_known", i), w), w).otherwise(VARIES)), " ")
    return rows.withColumn(to, template).drop("_words", "_n", "_known")


def message_templates(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    """Log messages grouped by the wording they share: how many, how many errors, and when first and last seen."""
    items = read_log_items(spark, folder)
    labelled = with_template(items.select("text", "level", "received"), materialize(learn_words(items, share)))
    return labelled.groupBy("template").agg(
        F.count("*").alias("rows"), F.count_if(is_error()).alias("errors"), F.min("received").alias("first_received"), F.max("received").alias("last_received")
    )


def store_words(known: DataFrame, path: str) -> None:
    """Keep what ``learn_words`` found, to label later messages alike."""
    write_run_folder(known, path)
