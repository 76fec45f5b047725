"""Source and warehouse table definitions.

Source tables store times as UTC timestamps and money as decimals. From the landing zone on,
times are epoch milliseconds and money is a 32-bit float.
"""

from dataclasses import dataclass

Schema = dict[str, str]

# End of an active version's validity: 9999-12-31 00:00 UTC in epoch milliseconds.
OPEN_END = 253402214400000
# Surrogate key of the unknown member, used when a customer or product has no matching version.
UNKNOWN_KEY = -1

TIME = "timestamp_ntz"
MONEY = "decimal(10,2)"


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark SQL and the readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table and its extract settings.

    `check_column` is the watermark column for incremental extracts. It must increase in commit order:
    a row committed with a value at or below the stored watermark is not extracted.
    """

    name: str
    source_schema: Schema
    key: tuple[str, ...]
    check_column: str

    @property
    def id_column(self) -> str:
        """The leading key column, used to partition parallel reads."""
        return self.key[0]

    @property
    def checks_time(self) -> bool:
        return self.source_schema[self.check_column] == TIME

    @property
    def amount_column(self) -> str | None:
        return next(
            (name for name, dtype in self.source_schema.items() if dtype == MONEY), None
        )

    @property
    def landed_schema(self) -> Schema:
        """The schema of the files in a load date's landing directory."""
        landed_types = {TIME: "bigint", MONEY: "float"}
        return {
            name: landed_types.get(dtype, dtype)
            for name, dtype in self.source_schema.items()
        }

    @property
    def staging_schema(self) -> Schema:
        return {**self.landed_schema, "load_date": "string"}


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension: one row per version, valid in `[effective_date, expiry_date)`."""

    role: str
    feed: SourceTable

    @property
    def name(self) -> str:
        return f"dim_{self.feed.name}"

    @property
    def key(self) -> str:
        return self.feed.id_column

    @property
    def attributes(self) -> list[str]:
        untracked = (self.key, self.feed.check_column)
        return [name for name in self.feed.source_schema if name not in untracked]

    @property
    def state_schema(self) -> Schema:
        """The schema of a member's landed state, before a surrogate key and expiry date are assigned."""
        landed = {
            name: self.feed.landed_schema[name] for name in (self.key, *self.attributes)
        }
        return {**landed, "effective_date": "bigint", "load_date": "string"}

    @property
    def schema(self) -> Schema:
        state = {
            name: dtype
            for name, dtype in self.state_schema.items()
            if name != "load_date"
        }
        validity = {"expiry_date": "bigint", "is_active": "boolean"}
        return {"surrogate_key": "bigint", **state, **validity, "load_date": "string"}

    @property
    def fact_key(self) -> str:
        """The fact column that holds this dimension's surrogate key."""
        return f"{self.role}_surrogate_key"

    @property
    def fact_effective(self) -> str:
        """The fact column that holds the effective date of the referenced version."""
        return f"{self.role}_effective"


CUSTOMERS = SourceTable(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "address": "string",
        "membership_tier": "string",
        "last_updated": TIME,
    },
    key=("customer_id",),
    check_column="last_updated",
)
PRODUCTS = SourceTable(
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "price": MONEY,
        "last_updated": TIME,
    },
    key=("product_id",),
    check_column="last_updated",
)
ORDERS = SourceTable(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": TIME,
        "total_amount": MONEY,
    },
    key=("order_id",),
    check_column="order_date",
)
LINES = SourceTable(
    "order_details",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": MONEY,
    },
    key=("order_id", "product_id"),
    check_column="order_id",
)
SOURCE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, LINES)

CUSTOMER = Dimension("customer", CUSTOMERS)
PRODUCT = Dimension("product", PRODUCTS)
DIMENSIONS = (CUSTOMER, PRODUCT)

# One order line with the dimension versions valid at order time. `total_amount` comes from the
# order header and repeats on every line of an order, so it must not be summed.
SALE_SCHEMA = {
    "order_id": "bigint",
    "product_id": "bigint",
    "customer_id": "bigint",
    "customer_surrogate_key": "bigint",
    "product_surrogate_key": "bigint",
    "customer_effective": "bigint",
    "product_effective": "bigint",
    "order_date": "bigint",
    "quantity": "int",
    "unit_price": "float",
    "total_amount": "float",
    "order_year": "string",
}
FACT_SCHEMA = {**SALE_SCHEMA, "line_amount": "decimal(28,2)", "load_date": "string"}
TRACKING_SCHEMA = {
    "table_name": "string",
    "last_value": "string",
    "last_load_date": "string",
}


def get_source_table(name: str) -> SourceTable:
    """Return the extract settings for a source table, or raise `ValueError` if it has none."""
    for table in SOURCE_TABLES:
        if table.name == name:
            return table
    raise ValueError(f"no extract settings for table {name!r}")
