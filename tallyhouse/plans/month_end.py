"""The end-to-end monthly pipeline, from raw responses to dashboards."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.datasets import CENTRAL, SATELLITE, STANDALONE
from tallyhouse.functions.periods import format_period, shift_month
from tallyhouse.operators.keys import fingerprints
from tallyhouse.operators.routing import Lookups
from tallyhouse.plans.dashboard_refresh import apply_refresh
from tallyhouse.plans.facility_sync import apply_central_sites, apply_standalone_sites
from tallyhouse.plans.provenance import read_programme
from tallyhouse.plans.report_load import load_responses
from tallyhouse.schemas import FACILITY
from tallyhouse.sources.payloads import (
    DATA_VALUES_ENDPOINT,
    GROUPS_ENDPOINT,
    filter_by_endpoints,
)
from tallyhouse.sources.store import Change, Snapshot, Store


def month_end_close(
    store: Store,
    payloads: DataFrame,
    category_map: DataFrame,
    element_map: DataFrame,
    as_of: date | None = None,
    run_ts: datetime | None = None,
    run_name: str | None = None,
) -> list[str]:
    """Close the month before ``as_of``, and return the names of the stages that this call ran.

    Facilities are synced first, so that new sites' cells load and sums roll up to the new parents.
    Each stage is committed with fingerprints of its own and all upstream inputs. A rerun skips the
    stages whose fingerprints are unchanged, so it resumes after a failure and picks up responses
    that have since been repaired. A new ``run_name`` runs all stages.
    """
    as_of = as_of or date.today()
    month = shift_month(as_of, -1)
    checkpoint_key = f"close of {month} in run {run_name or as_of}"
    programme = read_programme(Snapshot(store))
    periods = [format_period(month)]

    def run_report_load(change: Change) -> None:
        lookups = Lookups.prepare(
            category_map, change.read(FACILITY), element_map, programme
        )
        load_responses(change, payloads, lookups, programme.datasets(), periods, run_ts)

    # Stage name -> (stage function, inputs that no earlier stage reads).
    stages: dict[str, tuple[Callable[[Change], None], dict[str, DataFrame]]] = {
        "central sites": (
            lambda change: apply_central_sites(change, payloads),
            {
                "central": filter_by_endpoints(
                    payloads, CENTRAL, GROUPS_ENDPOINT, SATELLITE
                )
            },
        ),
        "standalone sites": (
            lambda change: apply_standalone_sites(change, payloads),
            {"standalone": filter_by_endpoints(payloads, STANDALONE)},
        ),
        "reports": (
            run_report_load,
            {
                "values": filter_by_endpoints(payloads, DATA_VALUES_ENDPOINT),
                "categories": category_map,
                "elements": element_map,
            },
        ),
        "dashboards": (lambda change: apply_refresh(change, month), {}),
    }
    input_fingerprints = fingerprints(
        **{name: df for _, inputs in stages.values() for name, df in inputs.items()}
    )
    checkpoints = store.progress(checkpoint_key, {})
    cumulative_fingerprints = list(programme.fingerprints().values())
    executed = []

    def run_stage(change: Change, name: str) -> None:
        stages[name][0](change)
        change.progress.setdefault(checkpoint_key, {})[name] = list(
            cumulative_fingerprints
        )

    for name, (_, inputs) in stages.items():
        cumulative_fingerprints.extend(map(input_fingerprints.get, inputs))
        if executed or checkpoints.get(name) != cumulative_fingerprints:
            store.apply(run_stage, name)
            executed.append(name)
    return executed
