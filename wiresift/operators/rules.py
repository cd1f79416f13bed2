"""Declarative alert rules, including the standard set for a fleet of SNMP devices.

The utilization, error and discard rules compare cumulative counters rather than rates, matching
the rules operators already use. Set ``reading=instant_rate`` to evaluate a rule on rates instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions import ieee
from wiresift.operators.series import (
    LOOKBACK,
    EvaluationGrid,
    Matcher,
    align_to_grid,
    count_changes,
    counter_column,
    instant_rate,
)


@dataclass(frozen=True)
class Rule:
    """An alert rule that fires once its condition has been continuously true for ``hold``.

    ``reading`` converts samples of ``metrics`` to evaluation points over the lookback ``window``.
    Series are filtered by ``matchers`` and, if ``sum_by`` is set, grouped by those labels and
    summed. ``condition`` takes one value per metric and returns the alert value, or null if the
    condition is not met. ``summary`` and ``description`` may contain ``{label}`` placeholders.
    """

    name: str
    severity: str
    hold: timedelta
    metrics: tuple[str, ...]
    condition: Callable[..., Column]
    summary: str = ""
    description: str = ""
    reading: Callable[[DataFrame, EvaluationGrid, timedelta], DataFrame] = align_to_grid
    window: timedelta = LOOKBACK
    matchers: tuple[Matcher, ...] = ()
    sum_by: tuple[str, ...] | None = None

    @property
    def reads_counters(self) -> bool:
        """Whether the rule reads only counter samples, as rate-based rules do."""
        return self.reading is instant_rate

    @property
    def columns(self) -> list[str]:
        """The column name of each metric in the output of `pivot_metrics`."""
        return [
            counter_column(name) if self.reads_counters else name
            for name in self.metrics
        ]


def above(value: Column, threshold: float) -> Column:
    """Return ``value`` if it is strictly greater than ``threshold``, otherwise null."""
    return F.when(ieee.greater(value, threshold), value)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(ieee.greater(denominator, 0), numerator / denominator)


_ANY_SNMP_JOB = Matcher("job", "=~", "snmp.*")

# Standard rules. Receivers match on their names, severities, summaries and descriptions.
INTERFACE_UTILIZATION = Rule(
    name="InterfaceUtilizationHigh",
    severity="pending_ai",
    hold=timedelta(minutes=5),
    metrics=("ifHCInOctets", "ifHCOutOctets", "ifSpeed"),
    condition=lambda octets_in, octets_out, speed: above(
        share(octets_in + octets_out, speed), 0.9
    ),
    summary="High Interface Utilization",
    description="Interface utilization exceeds 90% on {instance} for more than 5 minutes.",
)
PACKET_ERRORS = Rule(
    name="PacketErrorsHigh",
    severity="pending_ai",
    hold=timedelta(minutes=5),
    metrics=("ifInErrors", "ifOutErrors", "ifHCInOctets", "ifHCOutOctets"),
    condition=lambda errors_in, errors_out, octets_in, octets_out: above(
        share(errors_in + errors_out, octets_in + octets_out), 0.02
    ),
    summary="High Packet Errors",
    description="Packet errors exceed 2% on {instance} for more than 5 minutes.",
)
CPU_UTILIZATION = Rule(
    name="CPUUtilizationHigh",
    severity="pending_ai",
    hold=timedelta(minutes=10),
    metrics=("hrProcessorLoad",),
    condition=lambda load: above(load, 90),
    summary="High CPU Utilization",
    description="CPU utilization exceeds 90% on {instance} for more than 10 minutes.",
)
INTERFACE_FLAPPING = Rule(
    name="InterfaceFlapping",
    severity="pending_ai",
    hold=timedelta(minutes=2),
    metrics=("ifOperStatus",),
    reading=count_changes,
    window=timedelta(minutes=2),
    condition=lambda changes: above(changes, 5),
    summary="Interface Flapping Detected",
    description="Interface is flapping (more than 5 state changes within 2 minutes) on {instance}.",
)
DROPPED_PACKETS = Rule(
    name="DroppedPacketsHigh",
    severity="pending_ai",
    hold=timedelta(minutes=5),
    metrics=("ifInDiscards", "ifHCInOctets", "ifOutDiscards", "ifHCOutOctets"),
    condition=lambda discards_in, octets_in, discards_out, octets_out: F.coalesce(
        above(share(discards_in, octets_in), 0.01),
        above(share(discards_out, octets_out), 0.01),
    ),
    summary="High Dropped Packets",
    description="Dropped packets exceed 1% of total traffic on {instance}.",
)
DEVICE_DOWN = Rule(
    name="SNMPDeviceDown",
    severity="pending_ai",
    hold=timedelta(minutes=10),
    metrics=("up",),
    matchers=(Matcher("job", "=", "snmp"),),
    condition=lambda up: F.when(ieee.equal(up, 0), up),
    summary="SNMP Device {instance} is Down",
    description="No SNMP response for more than 10 minutes.",
)
SNMP_DOWN = Rule(
    name="SNMPDown",
    severity="critical",
    hold=timedelta(minutes=5),
    metrics=("up",),
    matchers=(_ANY_SNMP_JOB,),
    condition=lambda up: F.when(~ieee.equal(up, 1), up),
    summary="SNMP device down.",
    description="SNMP device {instance} from job {job} is down.",
)
WIFI_RX_ERRORS = Rule(
    name="SNMPUbiquitiRxErrorRate",
    severity="warning",
    hold=timedelta(minutes=5),
    metrics=("unifiVapRxDropped", "unifiVapRxErrors", "unifiVapRxPackets"),
    reading=instant_rate,
    matchers=(_ANY_SNMP_JOB,),
    sum_by=("instance",),
    condition=lambda dropped, errors, packets: above(
        ieee.divide(dropped + errors, packets), 0.2
    ),
    summary="High input error rate.",
    description="Access point {instance} from job {job} has input error rate > 20%.",
)
WIFI_TX_ERRORS = Rule(
    name="SNMPUbiquitiTxErrorRate",
    severity="warning",
    hold=timedelta(minutes=5),
    metrics=("unifiVapTxDropped", "unifiVapTxErrors", "unifiVapTxPackets"),
    reading=instant_rate,
    matchers=(_ANY_SNMP_JOB,),
    sum_by=("instance",),
    condition=lambda dropped, errors, packets: above(
        ieee.divide(dropped + errors, packets), 0.05
    ),
    summary="High output error rate.",
    description="Access point {instance} from job {job} has output error rate > 5%.",
)

STANDARD_RULES = (
    INTERFACE_UTILIZATION,
    PACKET_ERRORS,
    CPU_UTILIZATION,
    INTERFACE_FLAPPING,
    DROPPED_PACKETS,
    DEVICE_DOWN,
    SNMP_DOWN,
    WIFI_RX_ERRORS,
    WIFI_TX_ERRORS,
)


def standard_rules(names: Sequence[str] | None = None) -> list[Rule]:
    """Return the standard rules with the given names, or all of them if no names are given."""
    rules_by_name = {rule.name: rule for rule in STANDARD_RULES}
    if unknown_names := set(names or ()) - rules_by_name.keys():
        raise ValueError(
            f"unknown rules {sorted(unknown_names)}; expected some of {list(rules_by_name)}"
        )
    return [rules_by_name[name] for name in names or rules_by_name]
