"""Named access to the tables of one table folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.sources.raw import read_raw_tickets
from ticketflow.sources.tables import read_results, read_table, table_path


@dataclass(frozen=True)
class Tables:
    """The ticket, result, call, template, price and raw tables under ``folder``."""

    spark: SparkSession
    folder: str

    def tickets(self) -> DataFrame:
        """The tickets with their latest status.

        Jobs that score tickets store which ones became processed beside the table;
        a ticket never goes back, so one such row is enough.
        """
        stored = read_table(self.spark, self.folder, "tickets", schemas.TICKETS)
        if table_path(self.spark, self.folder, "ticket_status") is None:
            return stored
        done = read_table(self.spark, self.folder, "ticket_status", schemas.TICKET_STATUS)
        done = done.where("status = 'processed'").select(F.col("id").alias("done_id")).distinct()
        status = F.when(F.col("done_id").isNotNull(), "processed").otherwise(F.col("status"))
        return stored.join(done, stored["id"] == done["done_id"], "left").select(
            *[status.alias(name) if name == "status" else stored[name] for name in stored.columns])

    def ticket_texts(self) -> DataFrame:
        """``id, text`` of the tickets, for jobs that need no status."""
        return read_table(self.spark, self.folder, "tickets", schemas.TICKETS).select("id", "text")

    def results(self) -> DataFrame:
        return read_results(self.spark, self.folder)

    def completions(self) -> DataFrame:
        return read_table(self.spark, self.folder, "completions", schemas.COMPLETIONS)

    def templates(self) -> DataFrame:
        return read_table(self.spark, self.folder, "prompt_templates", schemas.PROMPT_TEMPLATES)

    def cost_profiles(self) -> DataFrame:
        return read_table(self.spark, self.folder, "cost_profiles", schemas.COST_PROFILES)

    def raw(self, keep: tuple[str, ...] = ()) -> DataFrame:
        path = table_path(self.spark, self.folder, "raw_tickets")
        if path is None:
            raise FileNotFoundError(f"no raw_tickets table under {self.folder}")
        return read_raw_tickets(self.spark, path, keep=keep)
