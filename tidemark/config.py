"""Declared schemas of the mirrored shop tables and the mirror's fixed settings."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Log position of the consistent snapshot the mirror starts from.  Snapshot
# rows are the first version of their key at this position; only changes with
# a strictly greater position are applied on top.
SNAPSHOT_LSN = 40_000_000_000_000

# Source tables carried by the mirror, as change-feed name -> destination name.
MAPPED_TABLES = {
    "public.categories": "categories",
    "public.customers": "customers",
    "public.products": "products",
    "public.orders": "orders",
    "public.order_items": "order_items",
    "public.payments": "payments",
}

# Allowed values of the enumerated source columns.
ORDER_STATUSES = ["pending", "paid", "shipped", "delivered", "cancelled"]
PAYMENT_STATUSES = ["pending", "succeeded", "failed", "refunded"]
PAYMENT_METHODS = ["card", "paypal", "bank_transfer"]


@dataclass(frozen=True)
class TableSpec:
    """A source table: destination name, primary key and declared columns.

    ``nullable`` lists the only columns that may hold NULL at the source.
    ``added`` lists columns that the source gained after the snapshot, as
    (name, type, the column it follows); they are absent from snapshot rows
    and take their zero value there.  ``former`` lists renamed columns as (name,
    earlier name); changes from before the rename carry the earlier one.
    """

    name: str
    key: str
    columns: tuple[tuple[str, DataType], ...]
    nullable: frozenset[str] = field(default_factory=frozenset)
    added: tuple[tuple[str, DataType, str], ...] = ()
    former: tuple[tuple[str, str], ...] = ()

    @property
    def source_name(self) -> str:
        return f"public.{self.name}"

    @property
    def snapshot_schema(self) -> StructType:
        return StructType(
            [StructField(c, t, c in self.nullable or c != self.key) for c, t in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def mirrored_columns(self) -> tuple[tuple[str, DataType], ...]:
        """Source columns with the columns added after the snapshot in place."""
        out: list[tuple[str, DataType]] = []
        for name, data_type in self.columns:
            out.append((name, data_type))
            out.extend((a, t) for a, t, after in self.added if after == name)
        return tuple(out)

    @property
    def added_columns(self) -> tuple[tuple[str, DataType], ...]:
        return tuple((a, t) for a, t, _ in self.added)

    def renamed(self, old: str, new: str) -> TableSpec:
        """The same table after the source renamed one of its columns."""
        name = lambda c: new if c == old else c
        return replace(
            self,
            columns=tuple((name(c), t) for c, t in self.columns),
            nullable=frozenset(map(name, self.nullable)),
            added=tuple((name(c), t, name(after)) for c, t, after in self.added),
            former=(*self.former, (new, old)),
        )


_TS = TimestampType()
_L = LongType()
_I = IntegerType()
_S = StringType()

TABLES: dict[str, TableSpec] = {
    "categories": TableSpec(
        "categories",
        "category_id",
        (("category_id", _L), ("name", _S), ("created_at", _TS)),
    ),
    "customers": TableSpec(
        "customers",
        "customer_id",
        (
            ("customer_id", _L),
            ("email", _S),
            ("first_name", _S),
            ("last_name", _S),
            ("country", _S),
            ("created_at", _TS),
            ("updated_at", _TS),
        ),
    ),
    "products": TableSpec(
        "products",
        "product_id",
        (
            ("product_id", _L),
            ("sku", _S),
            ("name", _S),
            ("category_id", _L),
            ("price_cents", _I),
            ("description", _S),
            ("created_at", _TS),
            ("updated_at", _TS),
        ),
        nullable=frozenset({"description"}),
        added=(("weight_grams", _I, "description"),),
    ),
    "orders": TableSpec(
        "orders",
        "order_id",
        (
            ("order_id", _L),
            ("customer_id", _L),
            ("status", _S),
            ("order_total_cents", _I),
            ("created_at", _TS),
            ("updated_at", _TS),
        ),
    ),
    "order_items": TableSpec(
        "order_items",
        "order_item_id",
        (
            ("order_item_id", _L),
            ("order_id", _L),
            ("product_id", _L),
            ("quantity", _I),
            ("unit_price_cents", _I),
            ("created_at", _TS),
        ),
    ),
    "payments": TableSpec(
        "payments",
        "payment_id",
        (
            ("payment_id", _L),
            ("order_id", _L),
            ("amount_cents", _I),
            ("method", _S),
            ("status", _S),
            ("processed_at", _TS),
        ),
        nullable=frozenset({"processed_at"}),
    ),
}

# Schema of the decoded change feed as delivered by the log reader.
FEED_SCHEMA = StructType(
    [
        StructField("_table", _S),
        StructField("_op", _S),
        StructField("_lsn", _L),
        StructField("_commit_ts", _TS),
        StructField("payload", _S),
        StructField("batch_id", _L),
    ]
)

SYNC_BATCHES_SCHEMA = StructType(
    [
        StructField("batch_id", _L),
        StructField("flow_name", _S),
        StructField("rows_in_batch", _L),
        StructField("start_time", _TS),
        StructField("end_time", _TS),
        StructField("batch_end_lsn", _L),
    ]
)
