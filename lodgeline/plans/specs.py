"""Declared keys, references and column rules of the model tables."""

from __future__ import annotations

from lodgeline.operators.audit import ColumnRules

# Primary key of every model table.
PRIMARY_KEYS = {
    "country": "country_id",
    "market_segment": "ms_id",
    "distribution_channel": "dc_id",
    "agent": "agent_id",
    "meal": "meal_id",
    "customer_type": "ct_id",
    "hotel": "hotel_id",
    "room_type": "room_id",
    "company": "company_id",
    "customer": "customer_id",
    "reservation": "reservation_id",
}

# Foreign keys: (child table, column, parent table, parent column, compare ignoring case).
FOREIGN_KEYS = [
    ("room_type", "hotel_id", "hotel", "hotel_id", False),
    ("customer", "country_id", "country", "country_id", True),
    ("reservation", "customer_id", "customer", "customer_id", False),
    ("reservation", "ms_id", "market_segment", "ms_id", False),
    ("reservation", "dc_id", "distribution_channel", "dc_id", False),
    ("reservation", "agent_id", "agent", "agent_id", False),
    ("reservation", "company_id", "company", "company_id", False),
    ("reservation", "meal_id", "meal", "meal_id", False),
    ("reservation", "ct_id", "customer_type", "ct_id", False),
    ("reservation", "assigned_room_id", "room_type", "room_id", False),
    ("reservation", "reserved_room_id", "room_type", "room_id", False),
]

# NOT NULL columns, text widths in characters and decimal ranges per table.
COLUMN_RULES = {
    "country": ColumnRules(widths={"country_id": 3, "country_name": 90}),
    "market_segment": ColumnRules(not_null=["ms_name", "ms_discount"], widths={"ms_name": 50},
                                  ranges={"ms_discount": (3, 2)}),
    "distribution_channel": ColumnRules(not_null=["dc_name"], widths={"dc_name": 50}),
    "agent": ColumnRules(widths={"agent_code": 10}),
    "meal": ColumnRules(not_null=["meal_code", "meal_cost", "meal_descr"],
                        widths={"meal_code": 2, "meal_descr": 100}, ranges={"meal_cost": (5, 2)}),
    "customer_type": ColumnRules(not_null=["ct_code"], widths={"ct_code": 50}),
    "hotel": ColumnRules(not_null=["hotel_name"], widths={"hotel_name": 100}),
    "room_type": ColumnRules(not_null=["room_code", "hotel_id"], widths={"room_code": 3}),
    "customer": ColumnRules(not_null=["c_first_name", "c_last_name"],
                            widths={"c_first_name": 50, "c_last_name": 50, "c_email": 254, "c_phone_no": 20,
                                    "c_credit_last": 4, "country_id": 3}),
    "reservation": ColumnRules(
        not_null=["customer_id", "deposit_type", "reservation_status", "guest_adults", "arrival_date",
                  "booking_date", "is_cancelled", "departure_date", "reserved_room_id"],
        widths={"deposit_type": 20, "reservation_status": 20}, ranges={"adr": (10, 2)}),
}

MODEL_TABLES = list(PRIMARY_KEYS)

# The reservation-room junction, written on request: its composite key and references.
JUNCTION = "reservation_room"
JUNCTION_KEY = ["reservation_id", "reserved_room"]
JUNCTION_REFERENCES = [
    (JUNCTION, "reservation_id", "reservation", "reservation_id", False),
    (JUNCTION, "reserved_room", "room_type", "room_id", False),
    (JUNCTION, "assigned_room", "room_type", "room_id", False),
]

# Declared columns of every model table, in order.
TABLE_COLUMNS = {
    "country": "country_id string, country_name string",
    "market_segment": "ms_id long, ms_name string, ms_discount decimal(3,2)",
    "distribution_channel": "dc_id long, dc_name string",
    "agent": "agent_id int, agent_code string",
    "meal": "meal_id long, meal_code string, meal_cost decimal(5,2), meal_descr string",
    "customer_type": "ct_id long, ct_code string",
    "hotel": "hotel_id long, hotel_name string",
    "room_type": "room_id long, room_code string, hotel_id long, hotel_name string",
    "company": "company_id int",
    "customer": "customer_id long, name_key string, email_key string, row_count long, best_score int, "
                "c_first_name string, c_last_name string, c_email string, c_phone_no string, c_credit_last string, "
                "c_completed_book int, c_cancelled_book int, country_id string",
    "reservation": "reservation_id long, src_file string, src_line int, customer_id long, ms_id long, dc_id long, "
                   "agent_id int, deposit_type string, reservation_status string, reservation_status_date date, "
                   "guest_babies int, guest_children int, guest_adults int, arrival_date date, booking_date date, "
                   "is_cancelled boolean, days_waiting_list int, booking_changes int, req_car_parking int, "
                   "special_req int, adr decimal(10,2), company_id int, meal_id long, ct_id long, "
                   "departure_date date, assigned_room_id long, reserved_room_id long",
    JUNCTION: "reservation_id long, reserved_room long, assigned_room long",
}

# Values of columns that the rows to write leave out; any other such column is NULL.
COLUMN_DEFAULTS = {
    "market_segment": {"ms_discount": 0},
    "meal": {"meal_cost": 0, "meal_descr": ""},
    "customer": {"c_completed_book": 0, "c_cancelled_book": 0},
    "reservation": {"guest_babies": 0, "guest_children": 0, "is_cancelled": False, "booking_changes": 0,
                    "req_car_parking": 0, "special_req": 0},
}
