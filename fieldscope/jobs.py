"""Runnable jobs: one function per published result, taking ``(spark, data_dir)``.

Each function reads the input tables under ``data_dir`` and returns a
DataFrame.  Most are lazy; those that store tables, the scorecards and the board
summaries run part of their work while the DataFrame is built.  Optional keyword parameters default to the
business defaults in :mod:`fieldscope.rules`.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from . import rules
from .functions.dates import as_date
from .operators import calendar, cash, contracts, places, quality, targets, timesheets
from .plans import board, capacity, catalog, customers, dossier, evaluations, finance, hindsight, journey, masons, nightly, officers, reviews, rosters, sales, scorecard, weekly
from .session import scratch_path
from .sources import loader, stored
from .sources.buckets import bucketed_by_contract
from .sources.tables import Tables
from .streaming import cash_stream, change_merge, pay_stream


def _tables(spark: SparkSession, data_dir: str, target_pool: targets.TargetPool | None = None) -> Tables:
    return targets.with_target_pool(Tables(spark, data_dir), target_pool)


def _published(df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Store a result whole under the name that readers query, replacing the previous one."""
    return stored.publish(df, _work_dir(df.sparkSession, f"tables/{name}", None, data_dir), name)


def completed_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.completed_value_daily(_tables(spark, data_dir))


def country_financials(spark: SparkSession, data_dir: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    return _published(finance.country_financials(_tables(spark, data_dir), as_date(as_of)), "country_financials", data_dir)


def branch_financials(spark: SparkSession, data_dir: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    return _published(finance.branch_financials(_tables(spark, data_dir), as_date(as_of)), "branch_financials", data_dir)


def cost_to_serve_vs_budget(spark: SparkSession, data_dir: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    return finance.cost_to_serve_vs_budget(_tables(spark, data_dir), as_date(as_of))


def cost_to_serve_ytd(spark: SparkSession, data_dir: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    return finance.cost_to_serve_ytd(_tables(spark, data_dir), as_date(as_of))


def company_kpi_monthly(spark: SparkSession, data_dir: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    return finance.company_kpi_monthly(_tables(spark, data_dir), as_date(as_of))


def classification_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.classification_drift(_tables(spark, data_dir))


def country_budget(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    return _published(targets.country_budget(_tables(spark, data_dir), year), "country_budget", data_dir)


def branch_capacity_targets(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    return _published(targets.branch_capacity_targets(_tables(spark, data_dir), year), "branch_capacity_targets", data_dir)


def branch_monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.branch_monthly_targets(_tables(spark, data_dir))


def revenue_target_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.revenue_target_rollup(_tables(spark, data_dir))


def weekly_target_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.weekly_target_shares(_tables(spark, data_dir))


def reallocate_targets(spark: SparkSession, data_dir: str, pool=None, recipients=None,
                       shares=rules.DEFAULT_REALLOCATION_SHARES, since=rules.DEFAULT_REALLOCATION_SINCE) -> DataFrame:
    return targets.reallocate_targets(_tables(spark, data_dir), pool, recipients, shares, as_date(since))


def manager_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.manager_region(_tables(spark, data_dir))


def hierarchy_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.hierarchy_bridge(_tables(spark, data_dir))


def contract_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(contracts.contract_master(_tables(spark, data_dir)), "contract_master", data_dir)


def contract_events(spark: SparkSession, data_dir: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    return contracts.contract_events(_tables(spark, data_dir), as_date(as_of))


def timesheet_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.timesheet_events(_tables(spark, data_dir))


def cash_lines(spark: SparkSession, data_dir: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    return cash.cash_lines(_tables(spark, data_dir), as_date(as_of))


def month_week_calendar(spark: SparkSession, data_dir: str | None = None, start=rules.HORIZON_START, end=None,
                        as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return calendar.month_week_calendar(spark, as_date(start), as_date(end), as_date(as_of))


def territory_capacity_monthly(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return capacity.territory_capacity_monthly(_tables(spark, data_dir), as_date(as_of))


def unnetted_mason_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.unnetted_mason_shortfall(_tables(spark, data_dir))


def mason_headcount_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.mason_headcount_levels(_tables(spark, data_dir))


def stock_snapshots(spark: SparkSession, data_dir: str, start=rules.HORIZON_START, end=None, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return capacity.stock_snapshots(_tables(spark, data_dir), as_date(start), as_date(end), as_date(as_of))


def weekly_flow_totals(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return capacity.weekly_flow_totals(_tables(spark, data_dir), as_date(as_of))


def rolling_distinct_masons(spark: SparkSession, data_dir: str, start=rules.HORIZON_START, end=None,
                            as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return capacity.rolling_distinct_masons(_tables(spark, data_dir), as_date(start), as_date(end), as_date(as_of))


def territory_attainment_rank(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return capacity.territory_attainment_rank(_tables(spark, data_dir), as_date(as_of))


def cso_headcount(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return sales.cso_headcount(_tables(spark, data_dir), as_date(as_of))


def cso_home_unit(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return sales.cso_home_unit(_tables(spark, data_dir), as_date(as_of))


def cso_tenure_ratio(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return sales.cso_tenure_ratio(_tables(spark, data_dir), as_date(as_of))


def collections_backlog(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return sales.collections_backlog(_tables(spark, data_dir), as_date(as_of))


def cso_open_followups(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return sales.cso_open_followups(_tables(spark, data_dir), as_date(as_of))


def commission_events(spark: SparkSession, data_dir: str, since=_dt.date(2026, 1, 1), as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return sales.commission_events(_tables(spark, data_dir), as_date(since), as_date(as_of))


def mason_earnings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return masons.mason_earnings_monthly(_tables(spark, data_dir))


def productive_mason_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return masons.productive_mason_weeks(_tables(spark, data_dir))


def mason_job_summary(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return masons.mason_job_summary(_tables(spark, data_dir), as_date(as_of))


def approx_masons_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return masons.approx_masons_monthly(_tables(spark, data_dir))


def approx_mason_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return masons.approx_mason_pay_quantiles(_tables(spark, data_dir))


def timesheet_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return masons.timesheet_approval_rate(_tables(spark, data_dir))


def branch_builds_monthly(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return masons.branch_builds_monthly(_tables(spark, data_dir), as_date(as_of))


def contract_payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return journey.contract_payment_flags(_tables(spark, data_dir))


def gate_crossing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return journey.gate_crossing_date(_tables(spark, data_dir))


def first_site_activity(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return journey.first_site_activity(_tables(spark, data_dir), as_date(as_of))


def journey_events(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return journey.journey_events(_tables(spark, data_dir), as_date(as_of))


def journey_position_as_of(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return journey.journey_position_as_of(_tables(spark, data_dir), as_date(as_of))


def contract_date_anomalies(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Store the findings, and apart from them the contracts to clean up (``contracts_to_clean``)."""
    t = _tables(spark, data_dir)
    findings = _published(journey.contract_date_anomalies(t, as_date(as_of)), "contract_date_anomalies", data_dir)
    _published(journey.contracts_to_clean(t, findings), "contracts_to_clean", data_dir)
    return findings


def backlog_months_of_work(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return journey.backlog_months_of_work(_tables(spark, data_dir), as_date(as_of))


def qa_first_pass(spark: SparkSession, data_dir: str, window_start=None) -> DataFrame:
    return quality.qa_first_pass(_tables(spark, data_dir), as_date(window_start))


def qa_outcome_rates(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return quality.qa_outcome_rates(_tables(spark, data_dir), as_date(start), as_date(end))


def location_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.location_ancestry(_tables(spark, data_dir))


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.classify_products(_tables(spark, data_dir))


def _work_dir(spark: SparkSession, name: str, out_dir: str | None, data_dir: str) -> str:
    """Where a job that stores tables writes them: the given folder, else a folder for this job and this
    input under the cluster's shared checkpoint folder (so runs over different inputs never share state)."""
    if out_dir:
        return out_dir
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return scratch_path(spark, "fieldscope", name, tag)


def load_replicated_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return loader.load_replicated_tables(spark, _tables(spark, data_dir), _work_dir(spark, "load_replicated_tables", out_dir, data_dir))


def refresh_recent_months(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, hot_months: int = 3,
                          table_path: str | None = None) -> DataFrame:
    path = table_path or _work_dir(spark, "territory_capacity_monthly_stored", None, data_dir)
    return nightly.refresh_recent_months(_tables(spark, data_dir), path, as_date(as_of), hot_months)


def export_completed_value(spark: SparkSession, data_dir: str, out_dir: str | None = None, sep: str = ",") -> DataFrame:
    return nightly.export_completed_value(_tables(spark, data_dir), _work_dir(spark, "export_completed_value", out_dir, data_dir), sep)


def nightly_build(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    return nightly.nightly_build(spark, _tables(spark, data_dir), _work_dir(spark, "nightly_build", root, data_dir), as_date(as_of))


def contracts_change_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return change_merge.contracts_change_merge(spark, data_dir, root)


def mason_weekly_pay_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return pay_stream.mason_weekly_pay_stream(spark, data_dir, root)


def unit_cash_daily_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return cash_stream.unit_cash_daily_stream(spark, data_dir, root)


def customer_journey(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return board.customer_journey(_tables(spark, data_dir), as_date(as_of))


def journey_ageing(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return board.journey_ageing(_tables(spark, data_dir), as_date(as_of))


def journey_grid(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, measure: str = "jobs") -> DataFrame:
    return board.journey_grid(_tables(spark, data_dir), as_date(as_of), measure)


def journey_worklist(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, bucket: str | None = None, search: str | None = None,
                     page: int = 1, page_size: int | None = None) -> DataFrame:
    """``search`` finds any part of a customer's name, phone number or sales officer in the stored search table."""
    found = None
    if search:
        path = _work_dir(spark, "customer_search", None, data_dir)
        if stored.manifest(spark, path) is None:
            customers.store_search_table(_tables(spark, data_dir), path)
        found = customers.find_customers(spark, path, [search])
    return board.journey_worklist(_tables(spark, data_dir), as_date(as_of), bucket, found, page, page_size)


def pending_evaluations(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return board.pending_evaluations(_tables(spark, data_dir), as_date(as_of))


def capacity_period(spark: SparkSession, data_dir: str, country=None, month=None, start=None, as_of=rules.DEFAULT_AS_OF,
                    target_pool: targets.TargetPool | None = None) -> DataFrame:
    return scorecard.capacity_period(_tables(spark, data_dir, target_pool), country, as_date(month), as_date(start), as_date(as_of))


def cso_performance_territory(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return officers.cso_performance_territory(_tables(spark, data_dir), as_date(as_of))


def cso_performance_branch(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return officers.cso_performance_branch(_tables(spark, data_dir), as_date(as_of))


def cso_cash_daily(spark: SparkSession, data_dir: str, since=officers.DEFAULT_CASH_SINCE, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return officers.cso_cash_daily(_tables(spark, data_dir), as_date(since), as_date(as_of))


def cso_cash_to_date(spark: SparkSession, data_dir: str, day=None, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return officers.cso_cash_to_date(_tables(spark, data_dir), as_date(day), as_date(as_of))


def cso_standing(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return officers.cso_standing(_tables(spark, data_dir), as_date(as_of))


def mason_weekly_roster(spark: SparkSession, data_dir: str, level=None, name=None, week_end=None, as_of=rules.DEFAULT_AS_OF,
                        target_pool: targets.TargetPool | None = None) -> DataFrame:
    return rosters.mason_weekly_roster(_tables(spark, data_dir, target_pool), level, name, as_date(week_end), as_date(as_of))


def mason_period_roster(spark: SparkSession, data_dir: str, country=None, level: str = "country", name=None, start=None, end=None,
                        weeks: str = "1234", as_of=rules.DEFAULT_AS_OF,
                        target_pool: targets.TargetPool | None = None) -> DataFrame:
    return rosters.mason_period_roster(_tables(spark, data_dir, target_pool), country, level, name, as_date(start), as_date(end), weeks, as_date(as_of))


def capacity_weekly(spark: SparkSession, data_dir: str, country=None, month=None, as_of=rules.DEFAULT_AS_OF,
                    target_pool: targets.TargetPool | None = None) -> DataFrame:
    return weekly.capacity_weekly(_tables(spark, data_dir, target_pool), country, as_date(month), as_date(as_of))


def focus_list(spark: SparkSession, data_dir: str, country=None, month=None, as_of=rules.DEFAULT_AS_OF,
               target_pool: targets.TargetPool | None = None) -> DataFrame:
    return weekly.focus_list(_tables(spark, data_dir, target_pool), country, as_date(month), as_date(as_of))


def attainment_trend(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, country=None) -> DataFrame:
    return reviews.attainment_trend(_tables(spark, data_dir), as_date(as_of), country)


def worst_units(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    return reviews.worst_units(_tables(spark, data_dir), as_date(as_of), n)


def reconciliation_report(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return reviews.reconciliation_report(_tables(spark, data_dir), as_date(as_of))


def qa_agreement(spark: SparkSession, data_dir: str, window_start=None) -> DataFrame:
    return reviews.qa_agreement(_tables(spark, data_dir), as_date(window_start))


def quality_monthly(spark: SparkSession, data_dir: str, window_start=None) -> DataFrame:
    return capacity.quality_monthly(_tables(spark, data_dir), as_date(window_start))


def productive_masons_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.productive_masons_monthly(_tables(spark, data_dir))


def four_week_comparison(spark: SparkSession, data_dir: str, start=rules.HORIZON_START, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return capacity.four_week_comparison(_tables(spark, data_dir), as_date(start), as_date(as_of))


def idle_sales_officers(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return sales.idle_sales_officers(_tables(spark, data_dir), as_date(as_of))


def journey_flow(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return journey.journey_flow(_tables(spark, data_dir), as_date(as_of))


def signing_cohorts(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return journey.signing_cohorts(_tables(spark, data_dir), as_date(as_of))


def qa_officer_scorecard(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return quality.qa_officer_scorecard(_tables(spark, data_dir), as_date(as_of))


def branch_cost_to_serve(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return finance.branch_cost_to_serve(_tables(spark, data_dir), as_date(as_of))


def cash_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean ledger (``cash_ledger``) and, apart, ``double_instalments`` and ``orphan_instalments``."""
    t = _tables(spark, data_dir)
    audited = _published(cash.audited_instalments(t), "audited_instalments", data_dir)
    ledger = audited.filter("verdict = 'counted'").drop("verdict", "repeats")
    _published(ledger, "cash_ledger", data_dir)
    _published(audited.filter("verdict = 'double'").drop("verdict"), "double_instalments", data_dir)
    _published(audited.filter("verdict IN ('no plan', 'no contract')").drop("repeats"), "orphan_instalments", data_dir)
    return cash.cash_ledger_audit(t, audited)


def qa_task_closure(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return evaluations.qa_task_closure(_tables(spark, data_dir), as_date(as_of))


def customer_search(spark: SparkSession, data_dir: str, terms: tuple[str, ...] = ("MBE", "nyá ko", "07 82"),
                    table_path: str | None = None) -> DataFrame:
    """Store the search table anew and look the terms up in it."""
    path = table_path or _work_dir(spark, "customer_search", None, data_dir)
    customers.store_search_table(_tables(spark, data_dir), path)
    return customers.find_customers(spark, path, terms)


def refresh_changed_months(spark: SparkSession, data_dir: str, last_run=_dt.date(2026, 10, 1), as_of=rules.DEFAULT_AS_OF,
                           table_path: str | None = None) -> DataFrame:
    path = table_path or _work_dir(spark, "territory_capacity_by_change", None, data_dir)
    return nightly.refresh_changed_months(_tables(spark, data_dir), path, as_date(last_run), as_date(as_of))


def staffing_gap_cause(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return reviews.staffing_gap_cause(_tables(spark, data_dir), as_date(as_of))


def unit_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.unit_name_suggestions(_tables(spark, data_dir))


def waiting_time_curves(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return hindsight.waiting_time_curves(_tables(spark, data_dir), as_date(as_of))


def month_restatements(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return hindsight.month_restatements(_tables(spark, data_dir), as_date(as_of))


def sql_catalog(spark: SparkSession, data_dir: str, territory=None, month=None) -> DataFrame:
    """Read the territory capacity job by its SQL name; see :func:`fieldscope.plans.catalog.query_jobs`."""
    return catalog.query_jobs(spark, data_dir, PUBLISHED, catalog.TERRITORY_MONTH_SQL, territory=territory, month=as_date(month))


# Every job of this module, under its own name.
PUBLISHED = {
    name: job for name, job in list(globals().items())
    if getattr(job, "__module__", None) == __name__ and not name.startswith("_") and name != "sql_catalog"
}


def contract_dossier(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Store the tables that know contracts in buckets by contract id, and join them there."""
    t = bucketed_by_contract(_tables(spark, data_dir), _work_dir(spark, "buckets", None, data_dir))
    return dossier.contract_dossier(t, as_date(as_of))
