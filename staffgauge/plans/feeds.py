"""The inputs of one report run, checked on arrival and cleaned on first use."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from functools import cached_property, reduce, wraps
from operator import and_
from typing import Concatenate, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staffgauge.plans import cleaning
from staffgauge.plans.budget import select_latest_sheet_rows
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.sources.exports import (
    REPORT_TABLES,
    FeedError,
    check_columns,
    missing_columns,
    read_tables,
)


class Feeds:
    """Raw tables by name, with their clean forms as lazy DataFrames.

    ``scope`` names columns that divide every table into separate runs, such as an input folder. Nothing
    matches across them, and each run's budget must already be reduced to one sheet. Otherwise the budget
    is ``budget_sheet``, by default the latest month's. ``lost`` names the optional tables that lack a column.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        rules: Rules = DEFAULT_RULES,
        scope: Sequence[str] = (),
        budget_sheet: str | None = None,
    ):
        self.raw = {table: check_columns(table, rows) for table, rows in raw.items()}
        self.lost = {
            table for table, rows in raw.items() if missing_columns(table, rows)
        }
        self.rules = rules
        self.scope = self.roster_scope = tuple(scope)
        self.budget_sheet = budget_sheet

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        tables: Iterable[str] = REPORT_TABLES,
        rules: Rules = DEFAULT_RULES,
        budget_sheet: str | None = None,
    ) -> Self:
        """Open the exports in a folder. A missing feed or required column raises ``FeedError`` at once."""
        return cls(read_tables(spark, folder, tables), rules, budget_sheet=budget_sheet)

    def replace(self, **raw: DataFrame) -> Self:
        """The same run with some raw tables exchanged. Plans already built for the others are kept."""
        changed = copy(self)
        changed.raw = self.raw | {
            table: check_columns(table, rows) for table, rows in raw.items()
        }
        changed.lost = self.lost - set(raw) | {
            table for table, rows in raw.items() if missing_columns(table, rows)
        }
        for name in [
            *raw,
            "hr_rows",
            *(["budget_rows", "stores"] if "store_budget" in raw else []),
        ]:
            vars(changed).pop(name, None)
        return changed

    def over_archive(self) -> Self:
        """The same run with all archived exports as its roster, each a roster of its own."""
        past = self.replace(roster=self.raw["roster_archive"].distinct())
        past.roster_scope = (*self.scope, "export_date")
        return past

    def select_run(self, **values: str) -> Self:
        """One run out of many, by the values of its ``scope`` columns."""
        chosen = reduce(and_, (col(name) == values[name] for name in self.scope))
        raw = {
            table: rows.filter(chosen).drop(*self.scope)
            for table, rows in self.raw.items()
        }
        return type(self)(raw, self.rules, budget_sheet=self.budget_sheet)

    @cached_property
    def roster(self) -> DataFrame:
        return cleaning.clean_roster(self.raw["roster"], self.rules)

    @cached_property
    def roster_archive(self) -> DataFrame:
        return cleaning.clean_roster(self.raw["roster_archive"], self.rules)

    @cached_property
    def hires(self) -> DataFrame:
        return cleaning.clean_employment_events(self.raw["hires"], "hired_at")

    @cached_property
    def terminations(self) -> DataFrame:
        return cleaning.clean_employment_events(
            self.raw["terminations"], "terminated_at"
        )

    @cached_property
    def leaves(self) -> DataFrame:
        return cleaning.validate_leaves(self.raw["leaves"], self.rules).valid()

    @cached_property
    def hr_rows(self) -> dict[str, DataFrame]:
        """The rows with an ID behind ``hr_titles`` and ``overrides``; one table if both come from one export."""
        raw = {
            table: self.raw[table]
            for table in ("hr_titles", "overrides")
            if table in self.raw
        }
        identified = {
            rows: cleaning.normalize_person_id(rows).filter("person_id != ''")
            for rows in set(raw.values())
        }
        return {table: identified[rows] for table, rows in raw.items()}

    @cached_property
    def hr_titles(self) -> DataFrame:
        return cleaning.validate_hr_titles(self.raw["hr_titles"]).latest(self.scope)

    @cached_property
    def overrides(self) -> DataFrame:
        return cleaning.validate_overrides(self.raw["overrides"]).latest(self.scope)

    @cached_property
    def override_list(self) -> DataFrame:
        return cleaning.validate_overrides(self.raw["override_list"]).latest(self.scope)

    @cached_property
    def job_catalog(self) -> DataFrame:
        return cleaning.validate_job_catalog(
            self.raw["job_catalog"], self.rules
        ).latest(self.scope)

    @cached_property
    def group_factors(self) -> DataFrame:
        return cleaning.validate_group_factors(
            self.raw["group_factors"], self.rules
        ).latest(self.scope)

    @cached_property
    def budget_rows(self) -> DataFrame:
        """The raw rows of the budget sheet that the run uses."""
        budget = self.raw["store_budget"]
        if self.budget_sheet is None:
            return (
                budget if self.scope else select_latest_sheet_rows(budget, self.rules)
            )
        named = budget.filter(col("sheet") == self.budget_sheet)
        if named.isEmpty():
            raise FeedError(f"The budget has no sheet named {self.budget_sheet}")
        return named

    @cached_property
    def stores(self) -> DataFrame:
        return cleaning.clean_stores(
            self.budget_rows, [*self.scope, "sheet"], self.rules
        )


def single_run[**P](
    plan: Callable[Concatenate[Feeds, P], DataFrame],
) -> Callable[Concatenate[Feeds, P], DataFrame]:
    """Mark a plan that would mix separate runs up, so that it refuses feeds with a ``scope``."""

    @wraps(plan)
    def checked(feeds: Feeds, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        if feeds.scope:
            raise ValueError(
                f"{plan.__name__} takes one run at a time; pick one with Feeds.select_run"
            )
        return plan(feeds, *args, **kwargs)

    return checked
