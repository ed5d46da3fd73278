"""Queries that apply, maintain and audit the denylist."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streamguard.batch import aliases, bans, denylist_audits, denylist_upkeep
from streamguard.operators.parsing import parse_accesses
from streamguard.operators.screening import drop_denylisted, union_denylists
from streamguard.plans.run import QueryRun
from streamguard.settings import VISITOR_KEYS
from streamguard.sources import schemas
from streamguard.sources.archive import Archive
from streamguard.sources.denylists import DenylistTable, FolderDenylist
from streamguard.streaming import feedback, gate


def denylist_file_filter_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream access lines and filter out visitors whose name is in the denylist text file."""
    run = QueryRun(spark, data_dir, work_dir)
    passed_table = run.log("passed", gate.PASSED_SCHEMA)
    with run.denylist_file() as load_denylist:
        run.play(
            partial(
                gate.start_filter, denylist=load_denylist, passed=passed_table.append
            ),
            "access_lines",
            quarantine=True,
        )
    return passed_table.read()


def denylist_feedback_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Filter each delivery against the denylist, append offenders to that list, and return the new entries."""
    run = QueryRun(spark, data_dir, work_dir)
    denylist = run.own_denylist()
    offenders_table = run.log("offenders", feedback.OFFENDER_SCHEMA)
    start_job = partial(
        feedback.start_feedback, denylist=denylist, display=offenders_table.append
    )
    run.play_by_delivery(start_job, "access_lines", quarantine=True)
    return offenders_table.read()


def denylist_reload_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Filter streamed accesses against the operator-edited denylist as of the end of their delivery."""
    run = QueryRun(spark, data_dir, work_dir)
    passed_table = run.log("passed", gate.PASSED_BY_DELIVERY_SCHEMA)
    start_job = partial(
        gate.start_edited_filter,
        entries=run.entries,
        changes=run.changes,
        passed=passed_table.append,
    )
    run.play(start_job, "access_lines")
    return passed_table.read()


def denylist_table_filter(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    denylist: DenylistTable | None = None,
) -> DataFrame:
    """Write the accesses whose name is not in `denylist`, which defaults to the archive's denylist table."""
    run = QueryRun(spark, data_dir, work_dir)
    denylist = denylist or FolderDenylist(spark, run.path("denylist_entries"))
    return run.store(
        "passed",
        drop_denylisted(run.accesses().select(*VISITOR_KEYS, "ts"), denylist.read()),
    )


def denylist_consolidate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the denylist file and table into one table, deduplicated by name."""
    run = QueryRun(spark, data_dir, work_dir)
    return run.store(
        "denylist", denylist_upkeep.merge_denylists(run.file_names(), run.entries())
    )


def denylist_apply_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the change log of additions and removals to a stored denylist, and quarantine invalid changes."""
    run = QueryRun(spark, data_dir, work_dir)
    denylist = denylist_upkeep.EditableDenylist(
        run.snapshot("denylist", denylist_upkeep.EDITABLE_DENYLIST_SCHEMA)
    )
    denylist.start_from(run.entries())
    run.store("quarantine", denylist.apply(run.changes()))
    return denylist.read()


def denylist_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the intervals during which each name was denylisted, for audits and appeals."""
    run = QueryRun(spark, data_dir, work_dir)
    return run.store(
        "history", denylist_upkeep.build_listing_history(run.entries(), run.changes())
    )


def denylist_offender_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert each rate limit offender into a stored denylist unless already listed, and return the denylist."""
    run = QueryRun(spark, data_dir, work_dir)
    denylist = run.own_denylist(
        f"{schemas.DENYLIST_ENTRY_SCHEMA}, first_window timestamp"
    )
    bans.add_offenders_to_denylist(run.accesses(), denylist, run.work.child("journal"))
    return denylist.read()


def denylist_feedback_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the bans of a self-updating denylist by event time, then write and return the allowed accesses."""
    run = QueryRun(spark, data_dir, work_dir)
    bans_df = run.store(
        "bans", bans.compute_permanent_bans(run.accesses(), run.entries())
    )
    return run.store(
        "passed", bans.filter_allowed_accesses(run.accesses(), run.entries(), bans_df)
    )


def ban_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report allowed and blocked traffic per automatic ban, and the non-offending IDs sharing the banned name."""
    archive = Archive(spark, data_dir)
    return bans.compute_ban_impact(archive.accesses(), archive.entries())


def temporary_ban_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bans and the accesses each one blocks, assuming a 5-minute ban for a rate limit violation."""
    archive = Archive(spark, data_dir)
    return bans.compute_temporary_bans(archive.accesses(), archive.entries())


def denylist_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accesses where a denylist loaded only once disagrees with the point-in-time denylist."""
    archive = Archive(spark, data_dir)
    return denylist_audits.find_stale_decisions(
        archive.accesses(), archive.entries(), archive.changes()
    )


def denylist_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic per denylisted name, including entries that never match."""
    archive = Archive(spark, data_dir)
    return denylist_audits.build_hit_report(
        archive.accesses(), archive.file_names(), archive.entries()
    )


def denylist_renamed_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denylisted IDs that bypass the name filter under a new name."""
    archive = Archive(spark, data_dir)
    return denylist_audits.find_renamed_visitors(archive.accesses(), archive.entries())


def denylist_lookalike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor names that differ from a denylisted name only in case, character width or one character."""
    archive = Archive(spark, data_dir)
    return denylist_audits.find_similar_names(archive.accesses(), archive.entries())


def denylist_alias_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted aliases of denylisted names by traversing shared user IDs."""
    archive = Archive(spark, data_dir)
    return aliases.find_unlisted_aliases(archive.accesses(), archive.entries())


def denylist_compact_screen(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write both denylists as a Bloom filter (no false negatives), and check all visitor names against it."""
    run = QueryRun(spark, data_dir, work_dir)
    denylist_df = union_denylists(run.file_names(), run.entries())
    bloom_filter_df = run.store(
        "screen", denylist_audits.build_bloom_filter(denylist_df)
    )
    return denylist_audits.check_names_with_bloom_filter(
        run.accesses(), bloom_filter_df, denylist_df
    )


def gate_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access lines per 30-second arrival window by outcome: invalid, blocked by either denylist, or passed."""
    archive = Archive(spark, data_dir)
    denylist_df = union_denylists(archive.file_names(), archive.entries())
    return denylist_audits.summarize_traffic(
        parse_accesses(archive.table("access_lines")), denylist_df
    )
