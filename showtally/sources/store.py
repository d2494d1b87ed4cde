"""The report store, with the schema, partitioning and default sort order of each report."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showtally.errors import InputError
from showtally.operators.competitors import EDGE_COLUMNS
from showtally.operators.lanes import SALTED_KEY
from showtally.operators.paging import sort_keys
from showtally.operators.screenings import STATUS_COUNT_COLUMNS
from showtally.operators.shares import METRICS
from showtally.operators.venues import GEO_COLUMNS, LEVELS
from showtally.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LOCAL_TIME,
    LONG,
    MONEY,
    MONEY_SUM,
    SCREENING_FIELDS,
    SCREENINGS,
    SHOW,
    TEXT,
    columns,
)
from showtally.scratch import cached
from showtally.session import run_concurrently
from showtally.sources.buckets import BucketedTable
from showtally.sources.tables import Table
from showtally.sources.versions import (
    CommitLog,
    Transaction,
    Snapshot,
    VersionedTable,
    VersionCatalog,
    WriteObserver,
)


class ReportSpec(NamedTuple):
    """The schema and layout of a stored report. In ``order``, a leading minus sorts a column descending.

    A frequently joined table is ``bucketed`` on its join key instead of being partitioned.
    """

    schema: StructType
    partition: str | None = None
    order: Sequence[str] = ()
    bucketed: Sequence[str] = ()

    def area_columns(self) -> list[str]:
        """Return the columns used to filter by cinema. Reports without per-cinema rows are small and need none."""
        names = self.schema.names
        if "own_code" in names:
            return ["own_code"]
        return (
            [name for name in GEO_COLUMNS if name in names] if "cinema" in names else []
        )

    def sort_keys(self, order: Sequence[str] | None = None) -> list[Column]:
        """Return nulls-last sort keys for the given order, or for the report's default order."""
        keys = self.order if order is None else order
        if unknown_columns := {key.removeprefix("-") for key in keys} - set(
            self.schema.names
        ):
            raise ValueError(
                f"Cannot sort by {sorted(unknown_columns)}; the report has {self.schema.names}."
            )
        return sort_keys(keys)


MEASURE_TYPES = dict(session=LONG, people=LONG, seats=LONG, bo=MONEY_SUM)
STATUS_TYPES = dict.fromkeys(STATUS_COUNT_COLUMNS, LONG)

# Metadata identifying the load that wrote a row.
AUDIT_COLUMNS = ("fetch_date", "fetched_at")

_GEO_FIELDS = dict.fromkeys(GEO_COLUMNS, TEXT)
_METRIC_FIELDS = {name: MEASURE_TYPES.get(name, DOUBLE) for name in METRICS}
_SCREENING_DETAIL_FIELDS = dict(
    op_date=DATE,
    pos_cinema=TEXT,
    **_GEO_FIELDS,
    hall=TEXT,
    film=TEXT,
    session_time=TEXT,
    session_status=TEXT,
    people=LONG,
    seats=LONG,
    bo=MONEY,
)
_PULL_FIELDS = dict(pull_date=DATE, account_id=LONG, pulled_at=LOCAL_TIME)
_COMPARED_SHOW_FIELDS = dict(
    movie_name=TEXT,
    show_date=DATE,
    show_time=TEXT,
    price=MONEY,
    sold_count=LONG,
    hall_name=TEXT,
    seats=LONG,
    version=TEXT,
    pulled_at=LOCAL_TIME,
)
_HALL_SORT_ORDER = (
    "-film_center",
    "-city",
    "-cinema",
    "hall",
    "session_time",
    "op_date",
    "film",
    "people",
    "bo",
)


def _build_level_specs(
    family: str, date_columns: Sequence[str], **audit_fields
) -> dict[str, ReportSpec]:
    return {
        f"{family}_{level}": ReportSpec(
            columns(
                **dict.fromkeys(date_columns, DATE),
                **dict.fromkeys(geo_columns, TEXT),
                film=TEXT,
                **_METRIC_FIELDS,
                **audit_fields,
            ),
            date_columns[0],
            ("-session", *geo_columns[-1:], "film"),
        )
        for level, geo_columns in LEVELS.items()
    }


# User-facing reports. Each write creates a new version, so concurrent readers are unaffected.
_VERSIONED_REPORTS = {
    **_build_level_specs(
        "film_share", ["op_date"], fetch_date=DATE, fetched_at=LOCAL_TIME
    ),
    **_build_level_specs(
        "presale_share", ["fetch_date", "presale_date"], fetched_at=LOCAL_TIME
    ),
    "screening_detail": ReportSpec(
        columns(
            **_SCREENING_DETAIL_FIELDS,
            avg_price=DOUBLE,
            occupancy=DOUBLE,
            fetch_date=DATE,
            fetched_at=LOCAL_TIME,
        ),
        "op_date",
        _HALL_SORT_ORDER,
    ),
    "status_refresh": ReportSpec(
        columns(
            op_date=DATE,
            pos_cinema=TEXT,
            film=TEXT,
            **_GEO_FIELDS,
            **STATUS_TYPES,
            fetch_date=DATE,
        ),
        "op_date",
    ),
    "live_status": ReportSpec(
        columns(
            op_date=DATE, pos_cinema=TEXT, film=TEXT, **_GEO_FIELDS, **STATUS_TYPES
        ),
        "op_date",
    ),
    "unscheduled_films": ReportSpec(
        columns(op_date=DATE, **_GEO_FIELDS, film=TEXT, fetch_date=DATE), "op_date"
    ),
    "top_film_gaps": ReportSpec(
        columns(presale_date=DATE, **_GEO_FIELDS, film=TEXT, film_rank=INT),
        "presale_date",
        ("film_center", "presale_date", "cinema", "film_rank", "city"),
    ),
    "watchlist_counts": ReportSpec(
        columns(
            op_date=DATE,
            pos_cinema=TEXT,
            **_GEO_FIELDS,
            **STATUS_TYPES,
            fetch_date=DATE,
        ),
        "op_date",
    ),
    "watchlist_off_hours": ReportSpec(
        columns(**_SCREENING_DETAIL_FIELDS, occupancy=TEXT, fetch_date=DATE), "op_date"
    ),
    "feature_audit": ReportSpec(
        columns(
            **_SCREENING_DETAIL_FIELDS,
            occupancy=DOUBLE,
            film_feature=TEXT,
            feature_count=INT,
            fetch_date=DATE,
        ),
        "op_date",
    ),
    "price_comparison": ReportSpec(
        columns(
            **dict.fromkeys(EDGE_COLUMNS, TEXT),
            **_COMPARED_SHOW_FIELDS,
            fetch_date=DATE,
        ),
        "show_date",
        ("show_date", "show_time"),
    ),
    "price_board": ReportSpec(
        columns(
            cinema_code=TEXT,
            hall_name=TEXT,
            movie_id=TEXT,
            show_ts=LOCAL_TIME,
            price=MONEY,
            sold_count=LONG,
            first_seen=LOCAL_TIME,
            last_seen=LOCAL_TIME,
            show_date=DATE,
        ),
        "show_date",
    ),
    "business_day_totals": ReportSpec(
        columns(
            snapshot_date=DATE,
            fetched_at=LOCAL_TIME,
            city=TEXT,
            day_start=LOCAL_TIME,
            day_end=LOCAL_TIME,
            **MEASURE_TYPES,
        ),
        "snapshot_date",
    ),
    "feed_coverage": ReportSpec(
        columns(
            pos_cinema=TEXT,
            exports_seen=LONG,
            exports_missed=LONG,
            late_exports=LONG,
            last_fetched_at=LOCAL_TIME,
            silent=BOOLEAN,
        )
    ),
    "next_day_forecasts": ReportSpec(
        columns(
            fetch_date=DATE,
            pos_cinema=TEXT,
            film=TEXT,
            predict_date=DATE,
            predict_bo=DOUBLE,
            predict_bo_percent=DOUBLE,
        ),
        "fetch_date",
        ("-predict_bo_percent",),
    ),
    "share_changes": ReportSpec(
        columns(
            restatement=TEXT,
            level=TEXT,
            **_GEO_FIELDS,
            op_date=DATE,
            film=TEXT,
            change=TEXT,
            **{
                f"{name}_change": data_type for name, data_type in MEASURE_TYPES.items()
            },
        ),
        "restatement",
    ),
    "title_index": ReportSpec(columns(op_date=DATE, piece=TEXT, film=TEXT), "op_date"),
    "closed_days": ReportSpec(
        columns(snapshot_date=DATE, pos_cinema=TEXT, fetched_at=LOCAL_TIME),
        "snapshot_date",
    ),
    "refresh_audit": ReportSpec(
        columns(
            run=INT,
            report=TEXT,
            snapshot_date=DATE,
            fetched_at=LOCAL_TIME,
            outcome=TEXT,
            rows_written=LONG,
            people_written=LONG,
            bo_written=MONEY_SUM,
        ),
        "snapshot_date",
    ),
    "price_pulls": ReportSpec(
        columns(
            **_PULL_FIELDS,
            lines=LONG,
            malformed=LONG,
            wrong_type=LONG,
            loaded=BOOLEAN,
            shows=LONG,
            price_sum=MONEY_SUM,
        ),
        "pull_date",
    ),
    "price_shows": ReportSpec(
        StructType(
            [*columns(**_PULL_FIELDS, page_no=INT), *SHOW, *columns(show_ts=LOCAL_TIME)]
        ),
        "pull_date",
    ),
    "quarantined_responses": ReportSpec(
        columns(**_PULL_FIELDS, file_path=TEXT, line=TEXT, reason=TEXT), "pull_date"
    ),
    "bucketed_shows": ReportSpec(
        columns(compete_cinema_code=TEXT, lane=LONG, **_COMPARED_SHOW_FIELDS),
        bucketed=SALTED_KEY,
    ),
    "bucketed_edges": ReportSpec(
        columns(**dict.fromkeys(EDGE_COLUMNS, TEXT), lane=LONG), bucketed=SALTED_KEY
    ),
    "screening_history": ReportSpec(
        columns(
            pos_cinema=TEXT,
            hall=TEXT,
            session_ts=LOCAL_TIME,
            film_raw=TEXT,
            session_status=TEXT,
            valid_from=LOCAL_TIME,
            valid_to=LOCAL_TIME,
            exports=LONG,
            segment=TEXT,
        ),
        "segment",
    ),
    "history_merges": ReportSpec(
        columns(merge_no=LONG, snapshot_date=DATE, fetched_at=LOCAL_TIME)
    ),
    "loaded_screenings": ReportSpec(
        columns(file_path=TEXT, line_no=LONG, snapshot_date=DATE, **SCREENING_FIELDS),
        "snapshot_date",
    ),
    "quarantined_lines": ReportSpec(
        columns(
            file_path=TEXT, line_no=LONG, line=TEXT, reason=TEXT, snapshot_date=DATE
        ),
        "snapshot_date",
    ),
    "quarantined_files": ReportSpec(
        columns(file_path=TEXT, reason=TEXT, snapshot_date=DATE), "snapshot_date"
    ),
}

# Append-only logs, stored as plain folders of Parquet files.
_UNVERSIONED_REPORTS = {
    "watchlist_alerts": ReportSpec(
        columns(
            pos_cinema=TEXT,
            hall=TEXT,
            session_ts=LOCAL_TIME,
            film=TEXT,
            op_date=DATE,
            cinema=TEXT,
            city=TEXT,
        ),
        "op_date",
    ),
    "late_screenings": ReportSpec(SCREENINGS, "snapshot_date"),
    "overtaken_screenings": ReportSpec(SCREENINGS, "snapshot_date"),
    "presale_calendar": ReportSpec(columns(fetch_date=DATE, presale_date=DATE)),
    "refresh_log": ReportSpec(
        columns(
            snapshot_date=DATE,
            update_time=LOCAL_TIME,
            loaded_at=LOCAL_TIME,
            fetch_date=DATE,
            row_count=LONG,
        )
    ),
    "run_log": ReportSpec(columns(run_id=TEXT, job=TEXT, report=TEXT, row_count=LONG)),
}

REPORTS = _VERSIONED_REPORTS | _UNVERSIONED_REPORTS


def get_report_columns(name: str, without: Sequence[str] = ()) -> list[str]:
    """Return a report's columns, excluding ``without`` and the audit columns, which only stored reports have."""
    return [
        column
        for column in REPORTS[name].schema.names
        if column not in (*AUDIT_COLUMNS, *without)
    ]


def get_level_table_names(family: str) -> list[str]:
    """Return the four table names of a report family, from chain level down to cinema level."""
    return [f"{family}_{level}" for level in LEVELS]


class ReportStore:
    """A folder with one table per entry in ``REPORTS``. Each read sees the latest published data."""

    def __init__(
        self, spark: SparkSession, folder: str, versions: VersionCatalog | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.commits = CommitLog(spark, f"{self.folder}/commits")
        self._versions = versions or self.commits

    def __getitem__(self, name: str) -> Table:
        spec = REPORTS[name]
        table_args = self.spark, f"{self.folder}/{name}", spec.schema, spec.partition
        if name in _UNVERSIONED_REPORTS:
            return Table(*table_args)
        if spec.bucketed:
            return BucketedTable(
                *table_args, name=name, versions=self._versions, key=spec.bucketed
            )
        return VersionedTable(
            *table_args,
            name=name,
            versions=self._versions,
            sorted_by=spec.area_columns(),
        )

    def __contains__(self, name: str) -> bool:
        return self[name].exists()

    def snapshot(self, commit: int | None = None) -> Self:
        """Return a snapshot of the versioned tables, as of now or an earlier commit, valid while it is retained."""
        if commit is not None and commit not in self.commits.numbers():
            raise InputError(
                f"{self.folder} has no commit {commit}, or no longer keeps it."
            )
        manifest = (
            self._versions.holdings()
            if commit is None
            else self.commits.holdings(commit)
        )
        return ReportStore(self.spark, self.folder, Snapshot(manifest))

    @contextmanager
    def publishing(self, observer: WriteObserver | None = None) -> Iterator[Self]:
        """Yield a transactional store whose writes to versioned tables commit atomically if the block succeeds.

        A nested transaction commits into its parent.
        """
        transaction = Transaction(self._versions, observer or self._versions.watch)
        yield ReportStore(self.spark, self.folder, transaction)
        transaction.publish()

    def unused_folders(self, commits_kept: int) -> list[str]:
        """Return the folders referenced only by expired commits, for a retention job to delete.

        Folders of in-progress writes are not in any commit, so they are never returned.
        """
        if commits_kept < 1:
            raise ValueError("The latest commit must be kept.")
        commit_numbers = self.commits.numbers()

        def get_referenced_folders(numbers: Sequence[int]) -> set[str]:
            entries = (
                entry
                for number in numbers
                for entry in self.commits.holdings(number).items()
            )
            return {
                f"{self.folder}/{name}/{folder}"
                for name, folders in entries
                for folder in folders
            }

        return sorted(
            get_referenced_folders(commit_numbers[:-commits_kept])
            - get_referenced_folders(commit_numbers[-commits_kept:])
        )

    def replace_slices(self, reports: Mapping[str, DataFrame], scope: Column) -> None:
        """Overwrite the partitions in ``scope`` across several tables, writing concurrently in one transaction."""
        with self.publishing() as staged_store:
            writes = [
                partial(staged_store[name].replace_slice, df, scope)
                for name, df in reports.items()
            ]
            run_concurrently(self.spark, writes)

    def replace_levels(
        self, family: str, shares_df: DataFrame, scope: Column, arranged: bool = False
    ) -> None:
        """Atomically overwrite the partitions in ``scope`` across a family's four tables, given rows of all levels.

        The rows are computed and rebalanced only once: the first write populates the cache for the other three.
        Set ``arranged`` to skip the shuffle when the rows are already partitioned by level and date.
        """
        partitioned_df = (
            shares_df
            if arranged
            else shares_df.hint(
                "rebalance", "level", REPORTS[f"{family}_total"].partition
            )
        )
        with cached(
            partitioned_df, at_once=False, rebalanced=not arranged
        ) as cached_df, self.publishing() as staged_store:
            first_write, *remaining_writes = [
                partial(
                    staged_store[name].as_arranged().replace_slice,
                    cached_df.filter(F.col("level") == level),
                    scope,
                )
                for name, level in zip(
                    get_level_table_names(family), LEVELS, strict=True
                )
            ]
            first_write()
            run_concurrently(self.spark, remaining_writes)

    def read_levels(self, family: str) -> DataFrame:
        """Union a family's four tables, adding a ``level`` column and nulls for finer-grained geographic columns."""
        snapshot = self.snapshot()
        level_dfs = [
            snapshot[f"{family}_{level}"].read().withColumn("level", F.lit(level))
            for level in LEVELS
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
        )
