"""Command-line interface with one subcommand per job. Options are derived from each job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.dates import Month
from aislewise.models import affinity, baseline, clusters, promo_units, response
from aislewise.plans import (
    audience_loads,
    audits,
    campaign_reports,
    featured_audiences,
    item_reports,
    member_reports,
    price_reports,
    promo_reports,
    sales_loads,
    weekly_audience,
)
from aislewise.plans.campaign_reports import Campaign
from aislewise.session import build_session
from aislewise.sources.audience_log import AudienceLog
from aislewise.sources.editions import Edition, current_edition
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming import conversions, latest_stock, member_activity, promo_sales
from aislewise.streaming.arrivals import Pace

JOBS: dict[str, Callable[..., Any]] = {
    "daily-report": price_reports.publish_daily_report,
    "calendar-report": price_reports.publish_calendar_report,
    "monthly-pack": promo_reports.publish_monthly_pack,
    "margin-trend": promo_reports.publish_margin_trend,
    "hierarchy-report": promo_reports.publish_hierarchy_report,
    "event-review": promo_reports.publish_event_review,
    "demand-study": promo_reports.publish_demand_study,
    "price-history": price_reports.publish_price_history,
    "readiness": item_reports.publish_readiness_report,
    "scorecard": item_reports.publish_scorecard,
    "weekly-audience": weekly_audience.build_weekly_audience,
    "plan-audiences": weekly_audience.plan_audiences,
    "featured-audiences": featured_audiences.build_featured_audiences,
    "backfill-audiences": audience_loads.backfill_audiences,
    "store-uploads": audience_loads.store_uploads,
    "export-contacts": audience_loads.export_contact_lists,
    "measure": campaign_reports.measure_campaigns,
    "response-curves": campaign_reports.follow_campaigns,
    "holdout-effects": campaign_reports.measure_against_holdouts,
    "campaign-effects": campaign_reports.estimate_campaign_effects,
    "measure-files": campaign_reports.measure_file_audience,
    "compare": campaign_reports.compare_campaigns,
    "compare-shadow": campaign_reports.compare_with_shadow,
    "cohort-study": campaign_reports.study_regional_cohort,
    "member-profile": member_reports.profile_members,
    "retention": member_reports.publish_retention,
    "audit-warehouse": audits.audit_warehouse,
    "audit-promotions": audits.audit_promotions,
    "load-lines": sales_loads.load_ticket_lines,
    "merge-daily-sales": sales_loads.merge_daily_sales,
    "buyer-sketches": sales_loads.publish_buyer_sketches,
    "follow-promo-sales": promo_sales.follow_promo_sales,
    "follow-members": member_activity.follow_member_activity,
    "follow-conversions": conversions.follow_conversions,
    "follow-stock": latest_stock.follow_stock,
    "train-clusters": clusters.train_member_clusters,
    "train-affinity": affinity.train_affinity_model,
    "train-baselines": baseline.train_baseline_model,
    "train-promo-units": promo_units.train_promo_units_model,
    "train-response": response.train_response_model,
}

PYTHON_ONLY_PARAMS = ("warehouse", "generations")

DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
MONTH_ARG = {"type": Month.parse, "metavar": "YYYY-MM"}
CAMPAIGN_ARG = {"type": Campaign.parse, "metavar": "NAME,START,END"}
OPEN_ENDED_ARG = {
    "action": "store_const",
    "const": None,
    "help": "let the window run from the launch to the end of the data",
}

OPTIONS: dict[str, dict[str, Any]] = {
    "as_of": {**DATE_ARG, "help": "the run date"},
    "since": {**DATE_ARG, "help": "the first campaign's launch"},
    "first_day": {**DATE_ARG, "help": "the first day with sales to use"},
    "last_day": {**DATE_ARG, "help": "the last day with sales to use"},
    "cutoff": {**DATE_ARG, "help": "learn only from what happened before this day"},
    "before": {
        "type": datetime.fromisoformat,
        "metavar": "TIMESTAMP",
        "help": "take lines that arrived before then",
    },
    "month": {**MONTH_ARG, "help": "the month to report on"},
    "first": {**MONTH_ARG, "help": "the first month"},
    "last": {**MONTH_ARG, "help": "the last month"},
    "year": {"type": int, "help": "the calendar year"},
    "days": {"type": int, "help": "length of a campaign's window, launch day included"},
    "lapse_months": {
        "type": int,
        "help": "months without a visit after which the regional tier takes a member",
    },
    "lapse_periods": {
        "type": int,
        "nargs": "+",
        "metavar": "MONTHS",
        "help": "absences that split the regional tier",
    },
    "out": {"metavar": "FOLDER", "help": "where the edition is published"},
    "log_folder": {"metavar": "FOLDER", "help": "the stored audience log"},
    "table_folder": {
        "metavar": "FOLDER",
        "help": "the stored table to keep up to date",
    },
    "raw_lines": {"metavar": "PATH", "help": "the Parquet ticket lines to load"},
    "lines_folder": {"metavar": "FOLDER", "help": "where files of ticket lines arrive"},
    "moves_folder": {
        "metavar": "FOLDER",
        "help": "where files of loyalty movements arrive",
    },
    "stock_folder": {"metavar": "FOLDER", "help": "where files of stock rows arrive"},
    "folders": {
        "nargs": "+",
        "metavar": "FOLDER",
        "help": "audience files to read instead of the warehouse's",
    },
    "calendar": {
        "metavar": "CSV",
        "help": "file with the columns campaign, start_date and end_date",
    },
    "campaigns": {
        "metavar": "CSV",
        "help": "file with the columns campaign, start_date, end_date and sku",
    },
    "sku_lists": {"metavar": "CSV", "help": "file with the columns campaign and sku"},
    "skus": {"metavar": "CSV", "help": "file with the column sku"},
    "stat_codes": {"metavar": "CSV", "help": "file with the column stat_code"},
    "codes": {"metavar": "CSV", "help": "file with the column that --code-kind names"},
    "code_kind": {
        "choices": list(weekly_audience.CODE_FILE_SCHEMAS),
        "help": "what lists the articles; by default stat_code",
    },
    "campaign": {"help": "the campaign's name"},
    "pattern": {"help": "only campaigns whose name contains this text"},
    "targeted": {**CAMPAIGN_ARG, "help": "the campaign that sent messages"},
    "untargeted": {**CAMPAIGN_ARG, "help": "the campaign that didn't"},
    "store_codes": {
        "type": int,
        "nargs": "+",
        "metavar": "CODE",
        "help": "the region's stores",
    },
    "offer_types": {
        "type": int,
        "nargs": "+",
        "metavar": "TYPE",
        "help": "the offer types to cover",
    },
    "exclude_names": {"nargs": "+", "metavar": "NAME", "help": "articles to leave out"},
    "count_once": {
        "action": "store_true",
        "help": "count each sale once, however many promotions cover it",
    },
    "skip_opt_outs": {
        "action": "store_true",
        "help": "leave out members on the do-not-contact list",
    },
    "per_household": {
        "action": "store_true",
        "help": "message only one of the members who share contact details",
    },
    "replace": {
        "action": "store_true",
        "help": "drop what is logged for this campaign, to correct an earlier run",
    },
    "clusters": {"type": int, "help": "the number of clusters"},
    "pace": {
        "type": Pace.parse,
        "metavar": "FILES[,INTERVAL]",
        "help": "batch size, and an interval to keep running",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="aislewise", description="Promotion, stock and loyalty analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--warehouse",
            metavar="FOLDER",
            help="folder with one Parquet table per source table",
        )
        source_group.add_argument(
            "--database", help="catalog database with the source tables"
        )
        subparser.add_argument(
            "--until",
            **DATE_ARG,
            help="ignore later sales and visits, to replay an earlier run",
        )
        subparser.add_argument(
            "--stored-log",
            metavar="FOLDER",
            help="use this audience log instead of the warehouse's",
        )
        subparser.add_argument(
            "--learned-scores",
            metavar="FOLDER",
            help="use the scores that train-affinity published",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in PYTHON_ONLY_PARAMS:
                continue
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
            if parameter.name == "days" and isinstance(None, parameter.annotation):
                subparser.add_argument(
                    "--open-ended",
                    dest="days",
                    default=argparse.SUPPRESS,
                    **OPEN_ENDED_ARG,
                )
    return parser


def load_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """Load the warehouse specified by the CLI arguments. Table schemas are validated on first use."""
    if args.warehouse:
        warehouse = Warehouse.from_folder(spark, args.warehouse, check=True)
    else:
        warehouse = Warehouse.from_catalog(spark, args.database)
    if args.stored_log:
        audience_log = AudienceLog(spark, args.stored_log)
        if not audience_log.table.exists():
            raise FileNotFoundError(
                f"no audience log is stored under {args.stored_log}"
            )
        warehouse = warehouse.replacing(audience_log=audience_log.read())
    if args.learned_scores:
        scores = current_edition(spark, args.learned_scores).read("affinity_scores")
        warehouse = warehouse.replacing(affinity_scores=scores)
    return warehouse.until(args.until) if args.until else warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it publishes an edition, print the edition's folder, row counts and notes as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")

    warehouse = load_warehouse(build_session(f"aislewise {args.job}"), args)
    result = JOBS[args.job](
        warehouse,
        **{name: value for name, value in vars(args).items() if name in OPTIONS},
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, Edition):
        print(
            json.dumps(
                {
                    "folder": result.folder,
                    "rows": result.row_counts,
                    "notes": result.notes,
                },
                indent=2,
            )
        )
