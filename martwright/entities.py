"""Schemas and data quality rules for the two entities the warehouse ingests.

Operators and jobs are written against :class:`Entity`, so sales and customers share all their code.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Source system timestamp, used only to determine the latest version of a record.
VERSION_COLUMN = "last_updated"


@dataclass(frozen=True)
class Entity:
    """The CSV schema, target tables and cleaning rules for a record type.

    Attributes:
        name: Entity name. Files whose names contain it are routed to this entity.
        raw_table: Table that stores every ingested row.
        clean_table: Deduplicated table with one row per key.
        columns: Column names and SQL types, in CSV field order.
        key: Business key that identifies a record across versions.
        needed: Cleaning drops rows with a null in any of these columns.
        required: Non-nullable columns of the clean table.
        positive: Cleaning drops rows unless all of these columns are greater than zero.
        clamped: Columns whose negative values are clamped to zero.
        capitalized: Columns converted to title case.
        filled: Replacement strings for nulls, by column.
        defaults: SQL default values for columns omitted from a write to the clean table.
    """

    name: str
    raw_table: str
    clean_table: str
    columns: Mapping[str, str]
    key: str
    needed: tuple[str, ...]
    required: tuple[str, ...]
    positive: tuple[str, ...] = ()
    clamped: tuple[str, ...] = ()
    capitalized: tuple[str, ...] = ()
    filled: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def indispensable(self) -> list[str]:
        """Required columns with no fill value. A row with a null in any of them cannot be stored."""
        return [name for name in self.required if name not in self.filled]

    @property
    def attributes(self) -> list[str]:
        """Columns other than the key and version, in schema order."""
        return [name for name in self.columns if name not in (self.key, VERSION_COLUMN)]


SALES = Entity(
    name="sales",
    raw_table="raw_sales",
    clean_table="sales_clean",
    columns={
        "sale_id": "BIGINT",
        "customer_id": "BIGINT",
        "product_id": "BIGINT",
        "store_id": "BIGINT",
        "sale_date": "DATE",
        "amount": "DECIMAL(10,2)",
        "discount_applied": "DECIMAL(5,2)",
        "region": "STRING",
        "data_source": "STRING",
        "last_updated": "TIMESTAMP_NTZ",
    },
    key="sale_id",
    needed=("sale_id", "customer_id", "sale_date"),
    required=(
        "sale_id",
        "customer_id",
        "product_id",
        "store_id",
        "sale_date",
        "amount",
    ),
    positive=("discount_applied",),
    clamped=("amount",),
    defaults={"discount_applied": "0"},
)

CUSTOMERS = Entity(
    name="customers",
    raw_table="raw_customers",
    clean_table="customers_clean",
    columns={
        "customer_id": "BIGINT",
        "first_name": "STRING",
        "last_name": "STRING",
        "email": "STRING",
        "registration_date": "DATE",
        "country": "STRING",
        "last_updated": "TIMESTAMP_NTZ",
    },
    key="customer_id",
    needed=("customer_id", "first_name", "last_name", "email", "registration_date"),
    required=("customer_id", "first_name", "last_name", "email", "registration_date"),
)

# Ordered by routing priority: a file name that matches both entities is routed to sales.
ENTITIES = (SALES, CUSTOMERS)

PLACEHOLDER_EMAIL = "unknown@example.invalid"

# Lenient rules for the same tables: keep undiscounted sales, fill missing emails and title-case names.
LENIENT_SALES = replace(SALES, positive=())
LENIENT_CUSTOMERS = replace(
    CUSTOMERS,
    needed=("customer_id", "first_name", "last_name", "registration_date"),
    capitalized=("first_name", "last_name"),
    filled={"email": PLACEHOLDER_EMAIL},
)
LENIENT_ENTITIES = (LENIENT_SALES, LENIENT_CUSTOMERS)
