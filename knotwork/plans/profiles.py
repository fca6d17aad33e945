"""Build the graph for each stored profile (a set of languages and a PageRank tolerance)."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph.pagerank import DEFAULT_TOLERANCE, is_valid_tolerance
from knotwork.operators.languages import DEFAULT_LANGUAGES, parse_languages
from knotwork.plans.outputs import extract_record_fields
from knotwork.plans.records import BuildProfile, GraphRecords
from knotwork.plans.settings import OUTPUTS
from knotwork.scratch import new_folder
from knotwork.session import run_concurrently, create_literal_table
from knotwork.sinks.folders import read_records, write_records
from knotwork.sources.tables import read_lines, read_table

log = logging.getLogger(__name__)

# Each profile duplicates most of the entity dump, so uncompressed output would be several times its size.
COMPRESSION = "gzip"


def read_profiles(profiles_df: DataFrame) -> dict[str, BuildProfile]:
    """Parse a settings table into profiles keyed by name, skipping any whose tolerance is not positive."""
    profiles = {}
    for name, languages, tolerance in profiles_df.select(
        "profile", "languages", "tolerance"
    ).collect():
        if tolerance is not None and not is_valid_tolerance(tolerance):
            log.warning(
                "skipping profile %r: its tolerance %r is not a positive number",
                name,
                tolerance,
            )
            continue
        language_codes = (
            DEFAULT_LANGUAGES if languages is None else parse_languages(languages)
        )
        profiles[name] = BuildProfile(language_codes, tolerance or DEFAULT_TOLERANCE)
    return profiles


def get_profile_output_path(root: str, profile_name: str, output: str) -> str:
    """Return the path of a profile's output. The name is URL-encoded to prevent path traversal outside `root`."""
    return f"{root}/profile-{quote(profile_name, safe='')}/{output}"


def build_profile_outputs(
    page_lines: DataFrame,
    entity_lines: DataFrame,
    profiles: Mapping[str, BuildProfile],
    root: str,
    compression: str | None = COMPRESSION,
) -> None:
    """Write three JSON Lines outputs per profile, parsing the dumps once. Use `compression=None` for plain text."""
    graph = GraphRecords(page_lines, entity_lines, list(profiles.values()))
    write_tasks = [
        partial(
            write_records,
            graph.of(output, profile),
            get_profile_output_path(root, name, output),
            compression,
        )
        for output in OUTPUTS
        for name, profile in profiles.items()
    ]
    run_concurrently(page_lines.sparkSession, *write_tasks)


def summarise_profiles(
    spark: SparkSession, profile_names: list[str], root: str
) -> DataFrame:
    """Return record, label and sitelink counts and the total item weight for each profile and output."""
    records = dict.fromkeys(
        OUTPUTS, create_literal_table(spark, [], "record string, profile string")
    )
    profile_outputs = [
        (profile_name, output) for profile_name in profile_names for output in OUTPUTS
    ]
    for profile_name, output in profile_outputs:
        profile_records = read_records(
            spark, get_profile_output_path(root, profile_name, output)
        )
        records[output] = records[output].union(
            profile_records.withColumn("profile", F.lit(profile_name))
        )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_labels", "n_sitelinks", "weight")
    ]
    output_stats = (
        extract_record_fields(
            records, "profile", "output", "n_labels", "n_sitelinks", "weight"
        )
        .groupBy("profile", "output")
        .agg(F.expr("count(*) AS n_records"), *sum_exprs)
    )
    return (
        create_literal_table(spark, profile_outputs, "profile string, output string")
        .join(output_stats, ["profile", "output"], "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (weight)", "if(output = 'items', weight, NULL) AS weight_sum"
        )
    )


def profile_builds(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    compression: str | None = COMPRESSION,
) -> DataFrame:
    """Build every stored profile and summarise its outputs."""
    profiles = read_profiles(read_table(spark, data_dir, "build_profiles"))
    root = folder or new_folder(spark, "profiles")
    dumps = read_lines(spark, data_dir, "page_dump"), read_lines(
        spark, data_dir, "entity_dump"
    )
    build_profile_outputs(*dumps, profiles, root, compression)
    return summarise_profiles(spark, list(profiles), root)
