"""Quarantine unreadable responses so that they can be fetched again."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, octet_length

from tallyhouse.operators.keys import union_all
from tallyhouse.operators.tally import ObservedMetrics
from tallyhouse.schemas import UNREADABLE_RESPONSES
from tallyhouse.sources import large_payloads
from tallyhouse.sources.json_ranges import RANGE_BYTES
from tallyhouse.sources.payloads import (
    extract_entries,
    marked_entries,
    filter_unreadable_responses,
)
from tallyhouse.sources.store import Change
from tallyhouse.workspace import materialize


class Sieve:
    """Parses each body once, both to extract its entries and to detect unreadable responses.

    Pass ``scan`` to the scan functions in ``tallyhouse.sources.payloads``, then call
    ``quarantine``. Bodies over ``split_threshold_bytes`` are parsed in parallel, in ranges of
    ``range_bytes``.
    """

    def __init__(
        self,
        split_threshold_bytes: int = 4 * RANGE_BYTES,
        range_bytes: int = RANGE_BYTES,
    ):
        self._whole_bytes = split_threshold_bytes
        self._range_bytes = range_bytes
        self._unreadable: list[DataFrame] = []

    def scan(
        self, payloads: DataFrame, array_field: str, fields: Sequence[str]
    ) -> DataFrame:
        """Like ``scan_entries``, but materialize the entries along with the unreadable bodies."""
        is_large = (octet_length("body") > self._whole_bytes).eqNullSafe(True)
        observed = ObservedMetrics(payloads, large=count_if(is_large))
        parsed = materialize(
            marked_entries(observed.rows.filter(~is_large), array_field, fields)
        )
        if observed.totals()["large"]:
            scan_args = (
                payloads.filter(is_large),
                array_field,
                fields,
                self._range_bytes,
            )
            parsed = parsed.unionByName(
                large_payloads.scan_entries_with_status(*scan_args)
            )
        self._unreadable.append(parsed.filter("NOT readable"))
        return extract_entries(parsed)

    def check(self, payloads: DataFrame) -> None:
        """Check responses for unreadable bodies without extracting their entries."""
        self._unreadable.append(filter_unreadable_responses(payloads))

    def unreadable(self) -> DataFrame:
        """Return the responses scanned so far that are not a single well-formed JSON object."""
        return union_all([UNREADABLE_RESPONSES.conform(df) for df in self._unreadable])

    def quarantine(self, change: Change) -> None:
        """Append the ``unreadable`` responses that are not yet in the quarantine table."""
        existing_keys = change.read(UNREADABLE_RESPONSES).select("payload_seq")
        change.append(
            UNREADABLE_RESPONSES,
            self.unreadable().join(existing_keys, "payload_seq", "left_anti"),
        )
