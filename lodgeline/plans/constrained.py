"""Loading the model under its declared constraints: valid rows are stored, all others set aside with what they break.

Tables load in order, parents first, and every table looks up its parents among stored rows only. So a rejection
carries on: a booking whose only customer was rejected has none, and is rejected in turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeline.operators.audit import ColumnRules, broken_rules
from lodgeline.plans.model import HotelModel
from lodgeline.plans.specs import COLUMN_DEFAULTS, COLUMN_RULES, JUNCTION, MODEL_TABLES, TABLE_COLUMNS
from lodgeline.sources.sinks import ScratchSpace, declared, materialize, output_root, read_written, write_table
from lodgeline.sources.tables import read_bookings, read_country_codes

REJECTED = "rejected_"


class ConstrainedLoad:
    """Writes tables below out_root, and the rows that break a rule beside them as rejected_<table>."""

    def __init__(self, out_root: str, scratch: ScratchSpace):
        self.out_root, self.scratch = out_root, scratch

    def store(self, name: str, rows: DataFrame, broken=None) -> DataFrame:
        """Store the valid ones of `rows`, which may have more columns than the table, and return them.

        `broken` names the rules each row breaks, by default those declared for the table's columns.
        """
        rules = broken_rules(COLUMN_RULES.get(name, ColumnRules())) if broken is None else broken
        checked = materialize(rows.withColumn("broken_rules", rules), f"checked-{name}", self.scratch)
        valid = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
        columns = [c.split()[0] for c in TABLE_COLUMNS[name].split(", ")]
        rejected = checked.where(F.size("broken_rules") > 0).select(*[c for c in columns if c in checked.columns], "broken_rules")
        write_table(declared(valid, TABLE_COLUMNS[name], COLUMN_DEFAULTS.get(name)), self.out_root, name)
        write_table(rejected, self.out_root, REJECTED + name)
        return valid


def country_rules() -> F.Column:
    """The column rules, no NULL key, and one row for each code ignoring case: the valid one with the first name."""
    broken = F.array_compact(F.array_append(broken_rules(COLUMN_RULES["country"]), F.when(F.col("country_id").isNull(), "country_id:not_null")))
    first = Window.partitionBy(F.upper("country_id"), F.size(broken) == 0).orderBy("country_name")
    return F.when((F.size(broken) == 0) & (F.row_number().over(first) > 1), F.array(F.lit("country_id:primary_key"))).otherwise(broken)


def with_missing_country(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Customers with `no_country`: whether they name a country that isn't stored, ignoring case."""
    known = countries.select(F.upper("country_id").alias("known"))
    found = customers.join(known, F.upper("country_id") == F.col("known"), "left")
    return found.withColumn("no_country", F.col("country_id").isNotNull() & F.col("known").isNull()).drop("known")


def load_under_constraints(spark: SparkSession, bookings: DataFrame, country_codes: DataFrame, out_root: str) -> DataFrame:
    """Store the twelve tables and their rejected rows below out_root; returns table_name, offered, stored and rejected.

    A column that a load leaves out takes its declared default; an explicit NULL stays NULL. Agents and companies are
    numbers that fit every rule, so their references always hold. A rerun replaces all tables.
    """
    scratch = ScratchSpace()
    load, model = ConstrainedLoad(out_root, scratch), HotelModel(bookings, country_codes, scratch=scratch)
    countries = load.store("country", model.country(), country_rules())
    # The model looks its keys up in these tables, so from here on it finds stored members only.
    model.market_segment_keyed = load.store("market_segment", model.market_segment_keyed)
    model.distribution_channel_keyed = load.store("distribution_channel", model.distribution_channel_keyed)
    load.store("agent", model.agent())
    model.meal_keyed = load.store("meal", model.meal_keyed)
    model.customer_type_keyed = load.store("customer_type", model.customer_type_keyed)
    model.hotel_keyed = load.store("hotel", model.hotel_keyed)
    model.room_type_keyed = load.store("room_type", model.room_type_keyed)
    load.store("company", model.company())
    no_country = F.when(F.col("no_country"), F.lit("country_id:reference"))
    model.customer_keyed = load.store("customer", with_missing_country(model.customer_keyed, countries),
                                      F.array_compact(F.array_append(broken_rules(COLUMN_RULES["customer"]), no_country)))
    model.fact = load.store("reservation", model.fact)
    # Read off stored reservations, whose rooms are stored too: key and references of the junction hold.
    load.store(JUNCTION, model.reservation_room())
    scratch.clear(spark)

    tables = [*MODEL_TABLES, JUNCTION]
    rows = [read_written(spark, out_root, prefix + name).select(F.lit(name).alias("table_name"), F.lit(bool(prefix)).alias("refused"))
            for name in tables for prefix in ("", REJECTED)]
    names = spark.createDataFrame([(name,) for name in tables], "table_name string")
    counts = reduce(DataFrame.unionByName, rows).groupBy("table_name").agg(
        F.count_if(~F.col("refused")).alias("stored"), F.count_if("refused").alias("rejected"))
    number = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return names.join(counts, "table_name", "left").select(
        "table_name", (number("stored") + number("rejected")).alias("offered"), number("stored").alias("stored"), number("rejected").alias("rejected"))


def load_constrained_model(spark: SparkSession, root: str) -> DataFrame:
    """Load the model of the tables below root under its constraints; returns how many rows each table took and refused."""
    return load_under_constraints(spark, read_bookings(spark, root), read_country_codes(spark, root), f"{output_root(spark, root)}/constrained")
