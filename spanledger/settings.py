"""Run configuration.

Jobs take the run time from these settings instead of the system clock, so runs are reproducible.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

# In priority order: if two feeds deliver the same version of a transfer, the first takes precedence.
FEEDS = ("stargate_feed", "layerzero_feed")

MODES = ("incremental", "full")

# Default wallet for lookups and fund tracing.
WATCHED_WALLET = "0x7e57c0ffee5a1d93b6402f8c11d7e9a4035bb0b1"


@dataclass(frozen=True)
class RunSettings:
    """Load options and the logical time of a run.

    Attributes:
        run_time: Timestamp recorded on written rows and used as the current time in all recency checks.
        run_id: Identifier recorded on written rows.
        home_chain: The source chain. Transfers to this chain are not cross-chain and are not stored.
        mode: "incremental" updates the stored table; "full" rebuilds it from the feeds.
        lookback: How far before the watermark (the latest stored load time) to reprocess the feeds.
        lookback_by_platform: Use a separate watermark per platform so that a lagging platform is not skipped.
        reload_feeds: Feeds to reload in full regardless of ``lookback``, e.g. after an upstream fix.
        heal: Also backfill stored rows with late-arriving metadata, prices or verification status.
        heal_window: How recently metadata or a price must have arrived to trigger a backfill.
        verification_window: How recently a verified flag must have changed to trigger a backfill.
        freshness: Maximum age of a table's latest load before the table is considered stale.
    """

    run_time: datetime = datetime(2024, 1, 31, tzinfo=UTC)
    run_id: str = "run-1"
    home_chain: str = "hearth"
    mode: str = "incremental"
    lookback: timedelta = timedelta(hours=4)
    lookback_by_platform: bool = False
    reload_feeds: tuple[str, ...] = ()
    heal: bool = False
    heal_window: timedelta = timedelta(days=14)
    verification_window: timedelta = timedelta(days=10)
    freshness: timedelta = timedelta(days=3)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if self.home_chain != self.home_chain.lower():
            raise ValueError(
                "home_chain must be lower case, like the stored chain names"
            )
        if self.lookback < timedelta(0):
            raise ValueError("lookback must not be negative")
        if unknown_feeds := sorted(set(self.reload_feeds) - set(FEEDS)):
            raise ValueError(f"cannot reload {unknown_feeds}: the feeds are {FEEDS}")


DEFAULT_RUN_SETTINGS = RunSettings()
