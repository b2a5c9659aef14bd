"""Scheduler entry point that loads, validates and publishes the bridge activity table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spanledger.plans.bridge.load import load
from spanledger.plans.bridge.publish import VIEW_NAME, publish, publish_to_catalog
from spanledger.plans.bridge.quality import run_checks
from spanledger.plans.bridge.storage import (
    get_activity_table,
    get_or_seed_activity_table,
)
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.workspace import resolve_output_dir

logger = logging.getLogger(__name__)


def bridge_scheduled_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    environment: str | None = None,
    database: str | None = None,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Load the feeds into the activity table, run quality checks, publish the view and return its rows.

    Failed checks are stored and logged; they neither remove rows nor stop publication.

    Setting ``environment`` (e.g. "dev") isolates the run from production: tables in ``<source_dir>/<environment>``
    override the default sources, output goes to ``<output_dir>/<environment>``, and the view name is prefixed with
    the environment. The view is created in ``database`` if given, or as a session-scoped temporary view otherwise.
    """
    for name in filter(None, (environment, *(database or "").split("."))):
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be part of a view's name")
    sources = Sources(spark, source_dir, environment)
    target_dir = resolve_output_dir(spark, output_dir)
    view_name = VIEW_NAME
    if environment:
        target_dir = f"{target_dir}/{environment}"
        view_name = f"{environment}_{view_name}"
    table = (
        get_activity_table(sources, target_dir)
        if settings.mode == "full"
        else get_or_seed_activity_table(sources, target_dir)
    )

    load(table, sources, settings)
    logger.info(
        "run %s wrote version %d of %s", settings.run_id, table.version, table.path
    )

    # Safe to collect: the report has only one row per check.
    for check in (
        run_checks(table.read(), target_dir, settings).filter("NOT passed").collect()
    ):
        logger.warning(
            "check %s of %s has %d failures",
            check.rule,
            check.column_name,
            check.failures,
        )

    if database:
        return publish_to_catalog(
            spark,
            table.relation(),
            sources.relation("chain_aliases"),
            f"{database}.{view_name}",
        )
    return publish(table.scan(), sources.read("chain_aliases"), view_name)
