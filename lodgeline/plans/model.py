"""The hotel booking model: ten dimensions and the reservation fact, derived from one staging
DataFrame. Small dimension inputs are materialized once, so their exact sizes are known before
the fact is planned and Spark broadcasts them only when they are small."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.functions import dates as dt
from lodgeline.functions import text as tx
from lodgeline.operators import dimensions as dims
from lodgeline.operators.joins import default_share, hot_keys_from_counts, salted_join
from lodgeline.operators.sequence import assign_dense_ids
from lodgeline.sources.sinks import ScratchSpace, materialize

# Discount granted per market segment (by name, ignoring case); any other segment gets 0.00.
SEGMENT_DISCOUNTS = {
    "direct": "0.10",
    "corporate": "0.15",
    "online ta": "0.30",
    "offline ta/to": "0.30",
    "complementary": "1.00",
    "groups": "0.10",
    "aviation": "0.20",
}

# Meal cost and description per meal code (ignoring case); any other code gets 0.00 and ''.
MEAL_COSTS = {"bb": "12.99", "fb": "21.99", "hb": "17.99", "sc": "35.00"}
MEAL_DESCRIPTIONS = {"bb": "Bed and Breakfast", "fb": "Full Board", "hb": "Half Board", "sc": "Self Catering"}

# NULL email is an identity value of its own; identity joins compare it through this marker.
NULL_EMAIL = "\u0000"

# Category columns that become dimensions, and the sentinel that marks a missing member.
CATEGORY_COLUMNS = ["market_segment", "distribution_channel", "meal", "customer_type", "hotel"]
UNDEFINED = ("Undefined",)

FACT_COLUMNS = [
    "reservation_id", "src_file", "src_line", "customer_id", "ms_id", "dc_id", "agent_id",
    "deposit_type", "reservation_status", "reservation_status_date", "guest_babies",
    "guest_children", "guest_adults", "arrival_date", "booking_date", "is_cancelled",
    "days_waiting_list", "booking_changes", "req_car_parking", "special_req", "adr",
    "company_id", "meal_id", "ct_id", "departure_date", "assigned_room_id", "reserved_room_id",
]


class HotelModel:
    """Lazily builds the model tables from a staging DataFrame (the extract's columns)."""

    def __init__(self, stg: DataFrame, country_codes: DataFrame | None = None, materialize_steps: bool = True,
                 scratch: ScratchSpace | None = None, match: str = "parsed"):
        """materialize_steps writes the small intermediate tables once (members, dimensions,
        customers) so later joins see their exact sizes and no step is computed twice. A job
        that only returns one dimension passes False and keeps a single lazy plan."""
        self.stg = stg
        self.country_codes = country_codes
        self.materialize_steps = materialize_steps
        self.scratch = scratch
        if match not in ("parsed", "identity"):
            raise ValueError("match is 'parsed' or 'identity'")
        # 'parsed' matches customers on parsed first name, last name and email, as the source
        # design does (a guest written with and without a title matches twice); 'identity'
        # matches on raw name and email and never multiplies a booking.
        self.match = match

    def _keep(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label, self.scratch) if self.materialize_steps else df

    # ---- shared inputs -------------------------------------------------------------------
    @cached_property
    def all_members(self) -> DataFrame:
        """Category members and room pairs, from one scan, written once (a small table)."""
        return self._keep(dims.model_members(self.stg, CATEGORY_COLUMNS), "members")

    @cached_property
    def members(self) -> DataFrame:
        return self.all_members.where(F.col("column_name") != "room").drop("hotel_key")

    @cached_property
    def rooms(self) -> DataFrame:
        return (self.all_members.where(F.col("column_name") == "room")
                .select(F.col("member_key").alias("code_key"), "hotel_key", F.col("spelling").alias("room_code")))

    # ---- dimensions (with internal lookup keys) ------------------------------------------
    @cached_property
    def category_dims(self) -> DataFrame:
        """Every category dimension in one small table: column_name, member_key, spelling, id.

        Ids run 1..n within each column. Written once, so each dimension is a filter of it and
        its exact size is known when the fact joins it.
        """
        m = self.members
        keep = ~((F.col("column_name").isin("market_segment", "distribution_channel", "meal"))
                 & (F.col("member_key") == UNDEFINED[0].lower()))
        rows = m.where(keep).select("column_name", "member_key", "spelling")
        numbered = assign_dense_ids(rows, ["member_key"], "id", group_cols=["column_name"], buckets=8)
        return self._keep(numbered, "category-dims")

    def _category(self, column: str, id_col: str, name_col: str) -> DataFrame:
        return (self.category_dims.where(F.col("column_name") == column)
                .select("member_key", F.col("id").alias(id_col), F.col("spelling").alias(name_col)))

    @cached_property
    def market_segment_keyed(self) -> DataFrame:
        d = self._category("market_segment", "ms_id", "ms_name")
        return d.withColumn("ms_discount", dims.mapped_value(F.col("member_key"), SEGMENT_DISCOUNTS, "0.00")
                            .cast("decimal(3,2)"))

    @cached_property
    def distribution_channel_keyed(self) -> DataFrame:
        return self._category("distribution_channel", "dc_id", "dc_name")

    @cached_property
    def meal_keyed(self) -> DataFrame:
        d = self._category("meal", "meal_id", "meal_code")
        return (d.withColumn("meal_cost", dims.mapped_value(F.col("member_key"), MEAL_COSTS, "0.00").cast("decimal(5,2)"))
                .withColumn("meal_descr", dims.mapped_value(F.col("member_key"), MEAL_DESCRIPTIONS, "")))

    @cached_property
    def customer_type_keyed(self) -> DataFrame:
        return self._category("customer_type", "ct_id", "ct_code")

    @cached_property
    def hotel_keyed(self) -> DataFrame:
        return self._category("hotel", "hotel_id", "hotel_name")

    @cached_property
    def room_type_keyed(self) -> DataFrame:
        hotels = self.hotel_keyed.select(F.col("member_key").alias("hotel_key"), "hotel_id", "hotel_name")
        rows = self.rooms.join(hotels, "hotel_key", "inner")
        return self._keep(assign_dense_ids(rows, ["hotel_key", "code_key"], "room_id", buckets=8), "room-type")

    @cached_property
    def customer_members(self) -> DataFrame:
        """Customers without ids, with the folded parsed-name keys the fact matches on."""
        members = dims.customer_rows(self.stg).select(
            "*", tx.fold_text("c_first_name").alias("_cf"), tx.fold_text("c_last_name").alias("_cl"),
            tx.fold_text("c_email").alias("_ce"))
        # Always written: numbering reads them twice, and the aggregation behind them should run once.
        return materialize(members, "customer-members", self.scratch)

    @cached_property
    def customer_keyed(self) -> DataFrame:
        """Customers with ids, plus the folded parsed-name keys the fact matches on."""
        numbered = assign_dense_ids(self.customer_members, ["name_key", "email_key"], "customer_id")
        return self._keep(numbered, "customer")

    # ---- public dimension tables ---------------------------------------------------------
    def market_segment(self) -> DataFrame:
        return self.market_segment_keyed.select("ms_id", "ms_name", "ms_discount")

    def distribution_channel(self) -> DataFrame:
        return self.distribution_channel_keyed.select("dc_id", "dc_name")

    def meal(self) -> DataFrame:
        return self.meal_keyed.select("meal_id", "meal_code", "meal_cost", "meal_descr")

    def customer_type(self) -> DataFrame:
        return self.customer_type_keyed.select("ct_id", "ct_code")

    def hotel(self) -> DataFrame:
        return self.hotel_keyed.select("hotel_id", "hotel_name")

    def room_type(self) -> DataFrame:
        return self.room_type_keyed.select("room_id", "room_code", "hotel_id", "hotel_name")

    def agent(self) -> DataFrame:
        a = dims.number_members(self.stg, "agent", "agent_id")
        return a.select("agent_id", F.concat(F.lit("AG"), F.lpad(F.col("agent_id").cast("string"), 3, "0")).alias("agent_code"))

    def company(self) -> DataFrame:
        return dims.number_members(self.stg, "company", "company_id")

    def customer(self) -> DataFrame:
        return self.customer_keyed.select(
            "customer_id", "name_key", "email_key", "row_count", "best_score", "c_first_name",
            "c_last_name", "c_email", "c_phone_no", "c_credit_last", "c_completed_book",
            "c_cancelled_book", "country_id")

    def country(self) -> DataFrame:
        if self.country_codes is None:
            raise ValueError("the country lookup was not given")
        return self.country_codes.select(F.col("alpha3").alias("country_id"), F.col("country").alias("country_name"))

    # ---- fact ------------------------------------------------------------------------------
    @property
    def row_number(self) -> list[str]:
        """src_row, where the staging rows are numbered."""
        return [c for c in self.stg.columns if c == "src_row"]

    @staticmethod
    def lookup_keys() -> list:
        """Staging columns as the keys that the category and room lookups compare."""
        return [tx.category_key(column).alias(key) for column, key in (
            ("market_segment", "_ms"), ("distribution_channel", "_dc"), ("meal", "_meal"), ("customer_type", "_ct"),
            ("hotel", "_hotel"), ("reserved_room_type", "_rr"), ("assigned_room_type", "_ar"))]

    def fact_base(self) -> DataFrame:
        """Staging rows projected to fact measures and lookup keys, small lookups resolved."""
        arrival = F.col("__arrival")
        base = self.stg.withColumn("__arrival", dt.arrival_date()).select(
            "src_file", "src_line", *self.row_number,
            *self.lookup_keys(),
            tx.rounded_int_from_text("agent").alias("agent_id"),
            tx.rounded_int_from_text("company").alias("company_id"),
            "deposit_type", "reservation_status",
            dt.status_date("reservation_status_date").alias("reservation_status_date"),
            tx.rounded_int_from_text("babies").alias("guest_babies"),
            tx.blank_to_zero_int("children").alias("guest_children"),
            F.col("adults").alias("guest_adults"),
            arrival.alias("arrival_date"),
            dt.booking_date(arrival).alias("booking_date"),
            (F.col("is_canceled") != 0).alias("is_cancelled"),
            F.col("days_in_waiting_list").alias("days_waiting_list"),
            "booking_changes",
            F.col("required_car_parking_spaces").alias("req_car_parking"),
            F.col("total_of_special_requests").alias("special_req"),
            "adr",
            dt.departure_date(arrival).alias("departure_date"),
            tx.fold_text(tx.first_name("name")).alias("_cf"),
            tx.fold_text(tx.last_name("name")).alias("_cl"),
            tx.fold_text("email").alias("_ce"),
            F.when(F.col("name").isNotNull(), tx.fold_text("name")).alias("_nk"),
            F.coalesce(tx.fold_text("email"), F.lit(NULL_EMAIL)).alias("_ek"),
        )
        return self.resolve_lookups(base)

    def resolve_lookups(self, base: DataFrame) -> DataFrame:
        """Rows that hold the lookup keys, with the ids of the category and room dimensions."""
        # Agent and company ids are the numbers themselves: their dimensions hold every number
        # found in the same staging rows, so a lookup join would return the value unchanged.
        lookups = [
            (self.market_segment_keyed.select(F.col("member_key").alias("_ms"), "ms_id"), "_ms"),
            (self.distribution_channel_keyed.select(F.col("member_key").alias("_dc"), "dc_id"), "_dc"),
            (self.meal_keyed.select(F.col("member_key").alias("_meal"), "meal_id"), "_meal"),
            (self.customer_type_keyed.select(F.col("member_key").alias("_ct"), "ct_id"), "_ct"),
        ]
        for dim, key in lookups:
            base = base.join(dim, key, "left")
        rooms = self.room_type_keyed.select("code_key", "hotel_key", "room_id")
        base = base.join(rooms.select(F.col("code_key").alias("_rr"), F.col("hotel_key").alias("_hotel"),
                                      F.col("room_id").alias("reserved_room_id")), ["_rr", "_hotel"], "left")
        base = base.join(rooms.select(F.col("code_key").alias("_ar"), F.col("hotel_key").alias("_hotel"),
                                      F.col("room_id").alias("assigned_room_id")), ["_ar", "_hotel"], "left")
        return base

    def customer_match_keys(self) -> DataFrame:
        """Customer rows keyed by folded parsed first name, last name and email."""
        return self.customer_keyed.select("_cf", "_cl", "_ce", "customer_id")

    @cached_property
    def hot_match_keys(self) -> DataFrame:
        """Customer match keys holding a large share of the staging rows.

        The match key is a function of the guest identity, so the rows per key are the summed
        row counts of the customers holding it: no extra pass over the staging rows is needed.
        """
        return hot_keys_from_counts(self.customer_members, ["_cf", "_cl", "_ce"], "row_count",
                                    default_share(self.stg))

    @staticmethod
    def match_key_columns() -> list:
        """The staging side of the customer match: folded parsed first and last name and email."""
        return [tx.fold_text(tx.first_name("name")).alias("_cf"), tx.fold_text(tx.last_name("name")).alias("_cl"),
                tx.fold_text("email").alias("_ce")]

    def staging_match_keys(self) -> DataFrame:
        """The customer match keys of every staging row."""
        return self.stg.select(*self.match_key_columns())

    def fact_unnumbered(self) -> DataFrame:
        """One row per staging row and matching customer (NULL customer when none matches)."""
        if self.match == "identity":
            ident = self.customer_keyed.select(F.col("name_key").alias("_nk"), "customer_id", "row_count",
                                               F.coalesce(F.col("email_key"), F.lit(NULL_EMAIL)).alias("_ek"))
            hot = hot_keys_from_counts(ident, ["_nk", "_ek"], "row_count", default_share(self.stg))
            joined = salted_join(self.fact_base(), ident.drop("row_count"), ["_nk", "_ek"],
                                 ["src_file", "src_line"], how="left", hot=hot)
        else:
            joined = salted_join(self.fact_base(), self.customer_match_keys(), ["_cf", "_cl", "_ce"],
                                 ["src_file", "src_line"], how="left", hot=self.hot_match_keys)
        return joined.select(*self.row_number, *[c for c in FACT_COLUMNS if c != "reservation_id"])

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact without ids, written once."""
        return materialize(self.fact_unnumbered(), "fact", self.scratch)

    @cached_property
    def fact(self) -> DataFrame:
        numbered = assign_dense_ids(self.fact_rows, ["src_file", "src_line", "customer_id"], "reservation_id")
        return numbered.select(*FACT_COLUMNS)

    def reservation_room(self) -> DataFrame:
        """The booking-room junction filled from the fact: one row per fact row with a reserved room."""
        return (self.fact.where(F.col("reserved_room_id").isNotNull())
                .select("reservation_id", F.col("reserved_room_id").alias("reserved_room"),
                        F.col("assigned_room_id").alias("assigned_room")))


def customer_match_counts(model: HotelModel, rows: DataFrame) -> DataFrame:
    """rows (with _cf, _cl, _ce match keys) plus `matches`: how many customers each row matches.

    Customers are first counted per match key, so the join cannot multiply rows; hot keys of
    the staging side are spread over several tasks. Counting needs no customer ids.
    """
    counts = model.customer_members.groupBy("_cf", "_cl", "_ce").agg(F.count(F.lit(1)).alias("matches"))
    joined = salted_join(rows, counts, ["_cf", "_cl", "_ce"], ["src_file", "src_line"], how="left",
                         hot=model.hot_match_keys)
    return joined.withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long"))
