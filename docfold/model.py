"""Entities, schemas and the parent-child hierarchy that ties them together.

A hierarchy is an ordered list of levels, root first. Each level names its table's
key, the column that points at its parent's key, the array that holds its rows
inside the parent document, and its payload columns. The retail model is one such
hierarchy: customers 1:N orders 1:N order items.

A level hangs below the one before it unless it names another parent, so a hierarchy may
branch: in ``AFTER_SALES`` an order holds both its items, which hold their returns, and
its payments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Level:
    """One entity of a hierarchy.

    ``columns`` lists the payload in output order, the key included. ``parent_key``
    is the column of this level that equals the parent's ``key``; it is ``None``
    for the root. ``array`` is the name of the array column that carries this
    level's rows inside its parent's document. ``parent`` names the level above; by
    default it is the one before this in the hierarchy.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    parent_key: str | None = None
    array: str | None = None
    count_name: str | None = None
    pos_name: str | None = None
    parent: str | None = None

    @property
    def n_column(self) -> str:
        """Name of the flat column holding the size of this level's array."""
        return self.count_name or f"n_{self.array}"

    @property
    def position_column(self) -> str:
        """Name of the flat column holding a row's 1-based position in its array."""
        return self.pos_name or f"{self.array}_pos"

    def __post_init__(self):
        if self.key not in self.columns:
            raise ValueError(f"level {self.name}: key {self.key} is not one of its columns")
        if self.parent_key is not None and self.parent_key not in self.columns:
            raise ValueError(f"level {self.name}: parent key {self.parent_key} is not one of its columns")


@dataclass(frozen=True)
class Hierarchy:
    """Levels, root first: a chain, or a tree where levels name their parents."""

    levels: tuple[Level, ...]
    schemas: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        if not self.levels:
            raise ValueError("a hierarchy needs at least one level")
        if self.levels[0].parent_key is not None:
            raise ValueError("the root level has no parent key")
        for child in self.levels[1:]:
            if child.parent_key is None or child.array is None:
                raise ValueError(f"level {child.name} needs a parent_key and an array name")
            if self.parent(child) not in self.levels[:self.levels.index(child)]:
                raise ValueError(f"level {child.name} comes before its parent")
        for level in self.levels:
            names = [*level.columns, *(child.array for child in self.children(level))]
            if len(set(names)) < len(names):
                raise ValueError(f"level {level.name}: an array has the name of another array or column")
        seen: dict[str, str] = {}
        for level in self.levels:
            for c in level.columns:
                if c in seen:
                    raise ValueError(
                        f"column {c!r} appears in both {seen[c]} and {level.name}; "
                        "column names must be unique across levels")
                seen[c] = level.name

    @property
    def root(self) -> Level:
        return self.levels[0]

    def level(self, name: str) -> Level:
        for lv in self.levels:
            if lv.name == name:
                return lv
        raise KeyError(name)

    def parent(self, level: Level) -> Level | None:
        """The level above; ``None`` for the root."""
        if level.parent is not None:
            return self.level(level.parent)
        at = self.levels.index(level)
        return self.levels[at - 1] if at else None

    def children(self, level: Level) -> list[Level]:
        """The levels directly below, in declared order."""
        return [lv for lv in self.levels[1:] if self.parent(lv) == level]

    def array_path(self, depth: int) -> list[str]:
        """Names of the arrays that lead from the root to level number ``depth``."""
        level, path = self.levels[depth], []
        while level != self.root:
            path.append(level.array)
            level = self.parent(level)
        return path[::-1]

    def chain(self) -> tuple[Level, ...]:
        """The levels, if each has one child at most. Wide rows need that: joining two
        kinds of children to one parent would pair each of one kind with each of the other."""
        if any(len(self.children(lv)) > 1 for lv in self.levels):
            raise ValueError("a hierarchy that branches has no wide rows")
        return self.levels


# Column types of the three retail dumps, in declared order.
CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_fname", T.StringType()),
    T.StructField("customer_lname", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("customer_password", T.StringType()),
    T.StructField("customer_street", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("customer_zipcode", T.StringType()),
])
ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_status", T.StringType()),
])
ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.LongType()),
    T.StructField("order_item_product_price", T.DoubleType()),
    T.StructField("order_item_quantity", T.LongType()),
    T.StructField("order_item_subtotal", T.DoubleType()),
])

# Warehouse load targets: same columns, money narrowed to float and quantity to int.
WH_CUSTOMERS_SCHEMA = CUSTOMERS_SCHEMA
WH_ORDERS_SCHEMA = ORDERS_SCHEMA
WH_ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.LongType()),
    T.StructField("order_item_product_price", T.FloatType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", T.FloatType()),
])

CUSTOMER_COLUMNS = tuple(CUSTOMERS_SCHEMA.fieldNames())
ORDER_COLUMNS = tuple(ORDERS_SCHEMA.fieldNames())
ITEM_COLUMNS = tuple(ORDER_ITEMS_SCHEMA.fieldNames())

RETAIL = Hierarchy(
    levels=(
        Level("customers", "customer_id", CUSTOMER_COLUMNS),
        Level("orders", "order_id", ORDER_COLUMNS, parent_key="order_customer_id",
              array="orders", count_name="n_orders", pos_name="order_pos"),
        Level("order_items", "order_item_id", ITEM_COLUMNS, parent_key="order_item_order_id",
              array="order_items", count_name="n_items", pos_name="item_pos"),
    ),
    schemas={"customers": CUSTOMERS_SCHEMA, "orders": ORDERS_SCHEMA,
             "order_items": ORDER_ITEMS_SCHEMA},
)

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("payment_order_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("payment_amount", T.DoubleType()),
])
RETURNS_SCHEMA = T.StructType([
    T.StructField("return_id", T.LongType()),
    T.StructField("return_order_item_id", T.LongType()),
    T.StructField("return_quantity", T.LongType()),
    T.StructField("return_reason", T.StringType()),
])

#: Orders with what happened to them afterwards: returned items, and payments.
AFTER_SALES = Hierarchy(
    levels=(
        *RETAIL.levels,
        Level("returns", "return_id", tuple(RETURNS_SCHEMA.fieldNames()), parent_key="return_order_item_id",
              array="returns"),
        Level("payments", "payment_id", tuple(PAYMENTS_SCHEMA.fieldNames()), parent_key="payment_order_id",
              array="payments", parent="orders"),
    ),
    schemas=RETAIL.schemas | {"returns": RETURNS_SCHEMA, "payments": PAYMENTS_SCHEMA},
)

WAREHOUSE_SCHEMAS = {
    "customers": WH_CUSTOMERS_SCHEMA,
    "orders": WH_ORDERS_SCHEMA,
    "order_items": WH_ORDER_ITEMS_SCHEMA,
}

# Source table names of the retailer's dumps, the received documents and the
# warehouse's current state, as stored in a tables folder.
DUMP_TABLES = {"customers": "shop_customers", "orders": "shop_orders",
               "order_items": "shop_order_items"}
AFTER_SALES_TABLES = DUMP_TABLES | {"returns": "shop_returns", "payments": "shop_payments"}
WAREHOUSE_TABLES = {"customers": "wh_customers", "orders": "wh_orders",
                    "order_items": "wh_order_items"}
DOCUMENTS_TABLE = "customer_docs"
EXPORT_LINES_TABLE = "export_lines"
