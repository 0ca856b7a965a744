"""Reporting views of the star schema, read from the warehouse or derived lazily from staging."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame

from dialstar.functions.dates import date_from_key
from dialstar.operators.skew import broadcast_if_small, lookup_join
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse import dimensions, placement
from dialstar.sources import schemas
from dialstar.sources.store import Store


class Star(ABC):
    """A star schema whose facts carry their customer version's ``region`` and ``customer_type``."""

    @property
    @abstractmethod
    def billing(self) -> DataFrame:
        """The invoice fact, dated by ``invoice_issued_date``."""

    @property
    @abstractmethod
    def usage(self) -> DataFrame:
        """The daily usage fact, dated by ``usage_date``, with its service's name and unit.

        The name and unit are null if the service has since been removed from the catalog.
        """

    @property
    @abstractmethod
    def holdings(self) -> DataFrame:
        """The timeline of each customer's active product assignment, excluding rejects."""

    @property
    @abstractmethod
    def versions(self) -> DataFrame:
        """The customer dimension."""

    @property
    @abstractmethod
    def products(self) -> DataFrame:
        """The product dimension."""

    @property
    @abstractmethod
    def calendar(self) -> DataFrame:
        """The date dimension."""


def open_star(staging: Staging, warehouse_dir: str | None) -> Star:
    """Return the star schema stored in ``warehouse_dir`` if given, or derive one from staging."""
    if warehouse_dir:
        return StoredStar(Store(staging.spark, warehouse_dir))
    return StagedStar(staging)


class StoredStar(Star):
    """A star schema read from a committed warehouse snapshot."""

    def __init__(self, store: Store):
        self._store = store

    @cached_property
    def billing(self) -> DataFrame:
        facts_df = self._store.read(schemas.FACT_BILLING.name)
        enriched_df = lookup_join(
            facts_df, self._customers, ["cust_sk"], ["billing_sk"]
        )
        return enriched_df.withColumn("invoice_issued_date", date_from_key("date_sk"))

    @cached_property
    def usage(self) -> DataFrame:
        services_df = self._store.read(schemas.DIM_SERVICE.name).drop("service_id")
        return (
            self._store.read(schemas.FACT_USAGE.name)
            .join(broadcast_if_small(services_df), "service_sk", "left")
            .join(self._customers, "cust_sk", "left")
        )

    @cached_property
    def holdings(self) -> DataFrame:
        bridge_df = self._store.read(schemas.DIM_CUSTOMER_PRODUCT.name)
        return dimensions.product_holdings(dimensions.bridged_assignments(bridge_df))

    @cached_property
    def products(self) -> DataFrame:
        return self._store.read(schemas.DIM_PRODUCT.name)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._store.read(schemas.DIM_DATE.name)

    @cached_property
    def versions(self) -> DataFrame:
        return self._store.read(schemas.DIM_CUSTOMER.name)

    @cached_property
    def _customers(self) -> DataFrame:
        # A provably unique join key lets Spark eliminate an outer join whose columns are unused.
        deduplicated_df = self.versions.dropDuplicates(["cust_sk"])
        return deduplicated_df.select("cust_sk", "region", "customer_type")


class StagedStar(Star):
    """The star schema a full load would produce, as lazy DataFrames without surrogate keys.

    Nothing is written, and only the tables and columns that a report uses are computed.
    """

    def __init__(self, staging: Staging):
        self._staging = staging

    @cached_property
    def billing(self) -> DataFrame:
        return placement.get_loadable_rows(self.placed_invoices)

    @cached_property
    def usage(self) -> DataFrame:
        return placement.get_loadable_rows(self.placed_usage).withColumns(
            placement.cast_usage_totals()
        )

    @cached_property
    def holdings(self) -> DataFrame:
        # No need to filter out assignments of unknown customers: their facts are never loaded.
        return dimensions.product_holdings(
            placement.get_loadable_rows(self.placed_assignments)
        )

    @cached_property
    def products(self) -> DataFrame:
        return self._staging.products

    @cached_property
    def calendar(self) -> DataFrame:
        return dimensions.calendar_days(self._staging.spark)

    @cached_property
    def versions(self) -> DataFrame:
        return dimensions.customer_versions(self._staging.customer_extracts)

    @cached_property
    def placed_assignments(self) -> DataFrame:
        return placement.place_assignments(
            self._staging.assignments, self.calendar, self.products
        )

    @cached_property
    def placed_invoices(self) -> DataFrame:
        invoices_df = self._staging.invoices
        return placement.place_invoices(
            invoices_df, self.calendar, self.versions, self.holdings
        )

    @cached_property
    def placed_usage(self) -> DataFrame:
        totals_df = placement.daily_totals(self._staging.usage)
        return placement.place_usage(
            totals_df, self.calendar, self.versions, self._staging.services
        )
