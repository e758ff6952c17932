"""Streaming jobs that maintain current-state tables for partners, companies and the final report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from registry_lake.functions.columns import filled
from registry_lake.operators.dedup import first_per_key, union_by_name, filter_by_keys
from registry_lake.plans import bronze, silver
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import (
    ARRIVAL_ORDER,
    COMPANY_KEY,
    LOAD_ORDER,
    LINEAGE_COLUMNS,
    PARTNER_FIELDS,
    PARTNER_KEY,
    schema_of,
)
from registry_lake.storage.keyed import KeyedTable
from registry_lake.streaming.jobs import StreamJob


def first_received(partners: DataFrame) -> DataFrame:
    """Return the earliest-received record for each company and partner document."""
    return first_per_key(partners, PARTNER_KEY, ARRIVAL_ORDER)


class EarliestPartners(StreamJob):
    """Maintains the earliest-received record per company and partner document, even with out-of-order input."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schema_of(*PARTNER_FIELDS, *LINEAGE_COLUMNS, "received_at")
        self.table = KeyedTable(
            spark, f"{folder}/partners", schema, PARTNER_KEY, first_received
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(bronze.partners(batch_df, ARRIVAL_ORDER), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _merge_latest_companies(rows: DataFrame) -> DataFrame:
    latest_record = F.max(struct(*ARRIVAL_ORDER, "razao_social", "cod_porte"))
    merged_df = rows.groupBy("cnpj").agg(
        latest_record.alias("newest"), F.min("first_received").alias("first_received")
    )
    return merged_df.select("cnpj", "newest.*", "first_received")


class LatestCompanies(StreamJob):
    """Maintains each company's most recently received name and size, and its first arrival time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{schema_of('cnpj', 'razao_social', 'cod_porte', *ARRIVAL_ORDER)}, first_received timestamp_ntz"
        self.table = KeyedTable(
            spark, f"{folder}/companies", schema, COMPANY_KEY, _merge_latest_companies
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        companies_df = bronze.companies(
            records_df.filter(filled("cnpj", "razao_social"))
        )
        return companies_df.withColumn("first_received", col("received_at")).select(
            *self.table.columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(_merge_latest_companies(batch_df), batch_id)

    def result(self) -> DataFrame:
        last_received = col("received_at").alias("last_received")
        return self.table.read().select(
            "cnpj", "razao_social", "cod_porte", "first_received", last_received
        )


class LiveReport(StreamJob):
    """Incrementally updates the final report from the bronze company and partner streams.

    Each batch writes deltas to the per-company counts. It reads only the buckets containing its partner keys,
    so a large company is not recounted every time one of its partner records arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self.rules = rules
        partner_schema = f"{schema_of(*PARTNER_KEY, *LOAD_ORDER)}, foreign int"
        company_schema = schema_of(*LOAD_ORDER, "cod_porte")
        report_schema = f"cnpj string, listing struct<{company_schema}>, partners bigint, foreigners bigint"
        path = f"{folder}/report_partners"
        bucket = F.hash(*PARTNER_KEY)
        self.partners = KeyedTable(
            spark, path, partner_schema, PARTNER_KEY, self._winners, bucket=bucket
        )
        self.report = KeyedTable(
            spark, f"{folder}/report", report_schema, COMPANY_KEY, self._totals
        )

    def _winners(self, partners: DataFrame) -> DataFrame:
        return silver.deduplicate(partners, PARTNER_KEY, self.rules)

    def _totals(self, rows: DataFrame) -> DataFrame:
        counts = (
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("partners", "foreigners")
        )
        agg_fn = F.max if self.rules.newest_wins else F.min
        return rows.groupBy("cnpj").agg(agg_fn("listing").alias("listing"), *counts)

    def prepare(self, companies: DataFrame, partners: DataFrame) -> DataFrame:
        company_struct = struct(*LOAD_ORDER, "cod_porte").alias("listing")
        is_foreign = self.rules.is_foreign(col("pais")).eqNullSafe(True).cast("int")
        partners_df = silver.eligible_partners(
            partners.filter(filled("cnpj")), self.rules
        ).withColumn("foreign", is_foreign)
        companies_df = silver.eligible_companies(companies, self.rules).select(
            "cnpj", company_struct
        )
        return union_by_name([companies_df, partners_df.select(*self.partners.columns)])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.partners.write(
            self._winners(batch_df.filter(filled("foreign"))), batch_id
        )
        existing_df = self.partners.read(
            lambda rows: filter_by_keys(rows, incoming_df, PARTNER_KEY),
            before=batch_id,
            buckets=self.partners.buckets_of(incoming_df),
        )
        join_key = struct(*PARTNER_KEY).alias("key")
        partner_struct = struct(*LOAD_ORDER, "foreign")
        old, new = col("old"), col("new")
        deltas_df = (
            incoming_df.select(join_key, partner_struct.alias("new"))
            .join(
                existing_df.select(join_key, partner_struct.alias("old")), "key", "left"
            )
            .filter(old.isNull() | (new > old if self.rules.newest_wins else new < old))
            .select(
                "key.cnpj",
                old.isNull().cast("int").alias("partners"),
                (new["foreign"] - coalesce(old["foreign"], lit(0))).alias("foreigners"),
            )
        )
        companies_df = batch_df.filter(filled("listing")).select("cnpj", "listing")
        self.report.write(
            self._totals(union_by_name([companies_df, deltas_df])), batch_id
        )

    def result(self) -> DataFrame:
        report_df = self.report.read().filter(filled("listing"))
        return report_df.select(
            "cnpj",
            col("partners").cast("int").alias("qtde_socios"),
            (col("foreigners") > 0).alias("flag_socio_estrangeiro"),
            self.rules.is_target(col("listing.cod_porte"), col("partners")).alias(
                "doc_alvo"
            ),
        )
