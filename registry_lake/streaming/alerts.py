"""Streaming jobs that flag foreign partners and unmatched partner records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from registry_lake.functions.columns import filled
from registry_lake.functions.stamps import minutes_interval, time_bucket
from registry_lake.functions.text import clean_columns, to_ascii, trim_space
from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.skew import HotKeys, hot_keys, salted_join
from registry_lake.plans import gold, silver
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import ARRIVAL_ORDER, COMPANY_KEY, PARTNER_KEY, schema_of
from registry_lake.session import run_concurrently
from registry_lake.storage.keyed import DELETED, KeyedTable
from registry_lake.streaming.current import first_received
from registry_lake.streaming.jobs import StreamJob


class ForeignPartnerAlerts(StreamJob):
    """Maintains one alert per foreign partner of a watchlisted company, based on the partner's earliest record."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self.rules = rules
        schema = schema_of(*PARTNER_KEY, "razao_social", "pais", *ARRIVAL_ORDER)
        self.watched = KeyedTable(
            spark, f"{folder}/watched", schema_of("cnpj", "razao_social"), COMPANY_KEY
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", schema, PARTNER_KEY, first_received
        )

    def watch(self, companies: DataFrame, partners: DataFrame) -> None:
        """Build the watchlist from snapshot companies with no foreign partner. A resumed job keeps its original."""
        gold_df = gold.companies(companies, partners, self.rules)
        self.watched.write(gold_df.filter(~col("flag_socio_estrangeiro")), version=0)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        cleaned_df = clean_columns(
            silver.eligible_partners(records_df, self.rules), to_ascii, ["cnpj"]
        )
        return cleaned_df.filter(self.rules.is_foreign(col("pais"))).select(
            *PARTNER_KEY, "pais", *ARRIVAL_ORDER
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        skewed_keys = hot_keys(batch_df, COMPANY_KEY)
        self.alerts.write(
            salted_join(
                first_received(batch_df),
                self.watched.read(),
                COMPANY_KEY,
                hot=skewed_keys,
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            *PARTNER_KEY, "razao_social", "pais", "received_at"
        )


_COMPANY_SLOT_KEY = ("cnpj", "slot")


def _aggregate_arrival_ranges(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.groupBy(*_COMPANY_SLOT_KEY).agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


class UnmatchedPartners(StreamJob):
    """Tracks partner records with no matching company record received within ``hours`` before or after them.

    Time is divided into tumbling windows (slots) of that length, and only each company's earliest and latest
    arrival per slot is stored. This gives exact matches with one lookup per partner record, however often its
    company was sent. A late company record removes the partners it matches from the unmatched table. Each batch
    reads state only for its own and adjacent slots.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 72):
        super().__init__(spark, folder)
        self.slot_minutes = hours * 60
        arrival_schema = (
            "cnpj string, slot bigint, earliest timestamp_ntz, latest timestamp_ntz"
        )
        unmatched_schema = f"{schema_of(*ARRIVAL_ORDER, 'cnpj')}, slot bigint"
        self.receipts = KeyedTable(
            spark,
            f"{folder}/company_receipts",
            arrival_schema,
            _COMPANY_SLOT_KEY,
            _aggregate_arrival_ranges,
            bucket=col("slot"),
        )
        self.unmatched = KeyedTable(
            spark,
            f"{folder}/unmatched",
            unmatched_schema,
            ARRIVAL_ORDER,
            bucket=col("slot"),
        )

    def prepare(self, companies: DataFrame, partners: DataFrame) -> DataFrame:
        """Union the two streams. Only partner records have a non-null ``source_file``."""
        arrivals_df = clean_columns(
            companies.filter(filled("cnpj")), trim_space, ["cnpj"]
        ).select("cnpj", "received_at")
        partners_df = clean_columns(partners, to_ascii, ["cnpj"]).select(
            "cnpj", *ARRIVAL_ORDER
        )
        return union_by_name([arrivals_df, partners_df]).withColumn(
            "slot", time_bucket(col("received_at"), self.slot_minutes)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        companies_df = batch_df.filter(~filled("source_file"))
        ranges_df = _aggregate_arrival_ranges(
            companies_df.withColumns(
                {bound: col("received_at") for bound in ("earliest", "latest")}
            )
        )
        partners_df = batch_df.filter(filled("source_file"))
        new_arrivals_df, skewed_keys, arrival_buckets, unmatched_buckets = (
            run_concurrently(
                self.spark,
                partial(self.receipts.write, ranges_df, batch_id),
                partial(hot_keys, partners_df, _COMPANY_SLOT_KEY),
                partial(self.receipts.buckets_of, partners_df, margin=1),
                partial(self.unmatched.buckets_of, companies_df, margin=1),
            )
        )
        company_keys_df = partners_df.select("cnpj").distinct()
        arrivals_df = self.receipts.read(
            lambda df: df.join(company_keys_df, "cnpj", "left_semi"),
            buckets=arrival_buckets,
        )
        inserts_df = self._checked(
            partners_df.distinct(), arrivals_df, skewed_keys
        ).filter(~col("matched"))
        deletes_df = self.unmatched.read(
            lambda unmatched_df: self._checked(unmatched_df, new_arrivals_df).filter(
                "matched"
            ),
            buckets=unmatched_buckets,
        )
        changes = [
            inserts_df.withColumn(DELETED, lit(False)),
            deletes_df.withColumn(DELETED, lit(True)),
        ]
        self.unmatched.write(union_by_name(changes), batch_id)

    def result(self) -> DataFrame:
        return self.unmatched.read().drop("slot")

    def _checked(
        self,
        partners_df: DataFrame,
        arrivals_df: DataFrame,
        skewed_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Add a ``matched`` flag. An arrival covers its slot, the start of the next and the end of the previous."""
        tolerance = minutes_interval(self.slot_minutes)
        offset = col("offset")
        coverage_df = (
            arrivals_df.withColumn("offset", explode(lit([-1, 0, 1])))
            .groupBy("cnpj", (col("slot") + offset).alias("slot"))
            .agg(
                F.max(when(offset >= 0, col("latest") + tolerance)).alias(
                    "covered_until"
                ),
                F.min(when(offset < 0, col("earliest") - tolerance)).alias(
                    "covered_from"
                ),
            )
        )
        is_matched = expr(
            "received_at <= covered_until OR received_at >= covered_from"
        ).eqNullSafe(True)
        return salted_join(
            partners_df, coverage_df, _COMPANY_SLOT_KEY, "left", skewed_keys
        ).withColumn("matched", is_matched)
