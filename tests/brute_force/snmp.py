"""Reference SNMP decoder that processes scrapes and readings sequentially."""

import re
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np

from tests.brute_force.labels import format_label_key

ADDRESS_WIDTHS = {"PhysAddress48": 6, "InetAddressIPv4": 4, "InetAddressIPv6": 16}
ADDRESS_TYPES = {1: "InetAddressIPv4", 2: "InetAddressIPv6"}
TYPES_BY_CODE = {
    "InetAddress": ADDRESS_TYPES,
    "InetAddressMissingSize": ADDRESS_TYPES,
    "LldpPortId": {3: "PhysAddress48", **dict.fromkeys([1, 2, 5, 7], "DisplayString")},
}


def get_scrape_key(row):
    return row["instance"], row["module_name"], row["ts"]


def group_by_scrape(readings):
    scrapes = defaultdict(list)
    for reading in sorted(readings, key=lambda reading: reading["pdu_seq"]):
        scrapes[get_scrape_key(reading)].append(reading)
    return scrapes


def format_octets(octets, value_type):
    if value_type == "DisplayString":
        return re.sub(
            "[\udc80-\udcff]+", "\ufffd", octets.decode(errors="surrogateescape")
        )
    if value_type not in ADDRESS_WIDTHS:
        return "0x" + octets.hex().upper() if octets else ""
    octets = octets.ljust(ADDRESS_WIDTHS[value_type], b"\0")[
        : ADDRESS_WIDTHS[value_type]
    ]
    if value_type == "InetAddressIPv4":
        return ".".join(map(str, octets))
    return octets.hex(":", 1 if value_type == "PhysAddress48" else 2).upper()


def show(reading, value_type):
    if reading["int_value"] is not None:
        return str(reading["int_value"])
    if reading["float_value"] is not None:
        return np.format_float_positional(reading["float_value"], trim="-")
    if (text := reading["text_value"]) is not None:
        return (
            text.removeprefix(".")
            if reading["wire_type"] == "ObjectIdentifier"
            else text
        )
    return (
        ""
        if reading["bytes_value"] is None
        else format_octets(reading["bytes_value"], value_type)
    )


def split_index(index, arcs):
    """Parse the leading index in ``arcs`` and return its label value and the arcs consumed."""
    padded, value_type, start = arcs + [0] * 1000, index.index_type, 0
    if value_type in TYPES_BY_CODE:
        start = 1 if value_type == "InetAddressMissingSize" else 2
        end = len(arcs) if start == 1 else 2 + padded[1]
        value_type = TYPES_BY_CODE[value_type].get(padded[0])
        start = start if value_type else 0
    elif value_type in ("OctetString", "DisplayString"):
        start = 0 if index.implied or index.fixed_size else 1
        end = len(arcs) if index.implied else index.fixed_size or 1 + padded[0]
    elif value_type not in ADDRESS_WIDTHS:
        enum_names = index.enum_values if value_type == "EnumAsInfo" else {}
        return enum_names.get(padded[0], str(padded[0])), padded[:1]
    if value_type in ADDRESS_WIDTHS:
        end = start + ADDRESS_WIDTHS[value_type]
    octets = bytes(arc % 256 for arc in padded[start:end])
    text = format_octets(octets, value_type)
    return (
        None if value_type == "DisplayString" and text.encode() != octets else text
    ), padded[:end]


def epoch_seconds(metric, octets):
    if octets is None:
        return None
    try:
        if metric.metric_type == "NTPTimeStamp":
            return int.from_bytes(octets[:4]) - 2208988800 if len(octets) >= 8 else None
        if metric.metric_type == "ParseDateAndTime":
            parsed = datetime.strptime(octets.decode(), metric.datetime_pattern)
            is_padded = len(parsed.strftime(metric.datetime_pattern)) == len(octets)
            return parsed.replace(tzinfo=UTC).timestamp() if is_padded else None
        seconds = datetime(
            int.from_bytes(octets[:2]), *octets[2:7], tzinfo=UTC
        ).timestamp()
        if len(octets) == 11:
            return seconds - {"+": 60, "-": -60}[chr(octets[8])] * (
                octets[9] * 60 + octets[10]
            )
        return seconds if len(octets) == 8 else None
    except (KeyError, TypeError, ValueError):
        return None


class DecodedReading:
    """A reading matched to a metric, with its index labels, final labels, samples and any error."""

    def __init__(self, reading, metric, latest_by_oid):
        self.reading = reading
        self.metric = metric
        self.latest = latest_by_oid
        self.arcs = [
            int(arc) for arc in reading["oid"][len(metric.oid) :].split(".")[1:]
        ]
        self.index_labels, arcs_by_label, remaining = {}, {}, self.arcs
        for index in metric.index_defs:
            self.index_labels[index.label_name], arcs_by_label[index.label_name] = (
                split_index(index, remaining)
            )
            remaining = remaining[len(arcs_by_label[index.label_name]) :]
        self.labels = dict(self.index_labels)
        for lookup in metric.lookups:
            self.look_up(lookup, arcs_by_label)
        self.resolved_type = self.type_at(metric.oid, self.arcs, metric.metric_type)
        self.samples = list(self.decode())

    def at(self, column_oid, index_arcs):
        return self.latest.get(".".join([column_oid, *map(str, index_arcs)]))

    def type_at(self, column_oid, index_arcs, value_type):
        if value_type not in TYPES_BY_CODE:
            return value_type
        type_reading = self.at(
            re.sub(r"\d+$", lambda match: str(int(match[0]) - 1), column_oid),
            index_arcs,
        )
        return TYPES_BY_CODE[value_type].get(
            type_reading and type_reading["int_value"], "OctetString"
        )

    def look_up(self, lookup, arcs_by_label):
        self.labels.pop(lookup.label_name, None)
        if source_arcs := [
            arcs_by_label.get(label, []) for label in lookup.source_labels
        ]:
            index_arcs = sum(source_arcs, [])
            self.labels[lookup.label_name] = ""
            if all(source_arcs) and (lookup_reading := self.at(lookup.oid, index_arcs)):
                value_type = self.type_at(lookup.oid, index_arcs, lookup.lookup_type)
                self.labels[lookup.label_name] = show(lookup_reading, value_type)
                arcs_by_label[lookup.label_name] = [
                    int(lookup_reading["int_value"] or 0)
                ]

    def decode(self):
        """Yield ``(metric name, value of the metric-named label, sample value)`` per sample."""
        metric, reading = self.metric, self.reading
        name = metric.metric
        metric_type = metric.metric_type
        octets = reading["bytes_value"]
        int_value = int(reading["int_value"] or 0)
        state = metric.enum_values.get(int_value, str(int_value))
        scale = metric.value_scale or 1.0
        offset = metric.value_offset
        if metric_type in ("counter", "gauge", "Float", "Double"):
            value = (
                int_value % 2**53 if reading["wire_type"] == "Counter64" else int_value
            )
            yield name, None, (value or reading["float_value"] or 0) * scale + offset
        elif metric_type in ("DateAndTime", "ParseDateAndTime", "NTPTimeStamp"):
            if (seconds := epoch_seconds(metric, octets)) is not None:
                yield name, None, seconds * scale + offset
        elif metric_type == "EnumAsInfo":
            yield f"{name}_info", state, 1.0
        elif metric_type == "EnumAsStateSet":
            for option in {state, *metric.enum_values.values()}:
                yield name, option, float(option == state)
        elif metric_type == "Bits":
            bits = "".join(f"{octet:08b}" for octet in octets or b"")
            for bit_no, flag in (
                metric.enum_values.items() if octets is not None else ()
            ):
                yield name, flag, float(bits[bit_no : bit_no + 1] == "1")
        elif metric.regex_extracts:
            values_by_suffix = {}
            for rule in metric.regex_extracts:
                match = re.fullmatch(rule.regex, show(reading, self.resolved_type))
                text = match and match.expand(
                    re.sub(r"\$(\d)", r"\\g<\1>", rule.value_template)
                )
                if text and re.fullmatch(
                    r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text
                ):
                    values_by_suffix.setdefault(rule.suffix, float(text))
            yield from (
                (name + suffix, None, value)
                for suffix, value in values_by_suffix.items()
            )
        else:
            yield name, self.labels.get(
                name, show(reading, self.resolved_type)
            ), scale + offset

    @property
    def fault(self):
        if None in self.index_labels.values():
            return "bad_index_text"
        if self.metric.metric_type == "Bits" and self.reading["bytes_value"] is None:
            return "not_bytes"
        return (
            "bad_time"
            if "Time" in self.metric.metric_type and not self.samples
            else None
        )


def decode_all(readings, metrics):
    for (_, module_name, _), scrape in group_by_scrape(readings).items():
        latest_by_oid = {
            r["oid"]: r for r in scrape if not r["wire_type"].startswith("NoSuch")
        }
        module_metrics = [
            metric for metric in metrics if metric.module_name == module_name
        ]
        for oid, reading in latest_by_oid.items():
            if matches := [
                metric
                for metric in module_metrics
                if f"{oid}.".startswith(f"{metric.oid}.")
            ]:
                yield DecodedReading(
                    reading,
                    min(matches, key=lambda metric: len(metric.oid)),
                    latest_by_oid,
                )


def wanted(readings, catalog, scrapes):
    modules = {module.module_name: module for module in catalog.modules}
    statuses = {get_scrape_key(row): row for row in scrapes}
    for key, scrape in group_by_scrape(readings).items():
        module, status = modules.get(key[1]), statuses.get(key, {})
        if module is None or status.get("ok") is False:
            continue
        static_indices, dynamic_indices = defaultdict(set), {}
        for rule in module.static_filters:
            for metric in catalog.metrics:
                uses_target = {lookup.oid for lookup in metric.lookups} & set(
                    rule.targets
                )
                if metric.module_name == key[1] and uses_target:
                    static_indices[metric.oid].update(rule.indices)
            for target in rule.targets:
                static_indices[target].update(rule.indices)
        for rule in module.dynamic_filters:
            if rule.oid not in (status.get("failed_filter_oids") or []):
                allowed_indices = {
                    r["oid"].split(".")[-1]
                    for r in scrape
                    if r["oid"].startswith(f"{rule.oid}.")
                    and any(
                        re.search(regex, show(r, "DisplayString"))
                        for regex in rule.regexes
                    )
                }
                dynamic_indices.update(dict.fromkeys(rule.targets, allowed_indices))
        for reading in scrape:
            oid = reading["oid"]
            is_walked = any(
                f"{oid}.".startswith(f"{root}.") for root in module.walk_oids
            )
            if (is_walked or oid in module.get_oids) and all(
                oid[len(column_oid) + 1 :] in allowed_indices
                for column_oid, allowed_indices in [
                    *static_indices.items(),
                    *dynamic_indices.items(),
                ]
                if oid.startswith(f"{column_oid}.")
            ):
                yield reading


def samples(readings, catalog, scrapes=(), targets=None):
    """Yield ``(reading, metric, kind, series_key, value)`` for every sample the job produces."""
    sorted_targets = sorted(targets or [], key=lambda target: target["target_seq"])
    labels_by_instance = {
        target["instance"]: target["labels"] for target in sorted_targets
    }
    for decoded in decode_all(
        wanted(readings, catalog, scrapes), catalog.with_overrides().metrics
    ):
        instance, metric = decoded.reading["instance"], decoded.metric
        configured_labels = {
            name: value
            for name, value in (labels_by_instance.get(instance) or {}).items()
            if value
        }
        target_labels = (
            {}
            if targets is None
            else {"job": "snmp", **configured_labels, "instance": instance}
        )
        kind = "counter" if metric.metric_type == "counter" else "gauge"
        for name, label_value, value in [] if decoded.fault else decoded.samples:
            labels = (
                decoded.labels
                if label_value is None
                else {**decoded.labels, metric.metric: label_value}
            )
            labels = {
                f"exported_{k}" if k in target_labels else k: v
                for k, v in labels.items()
                if v
            }
            yield decoded.reading, name, kind, format_label_key(
                labels | target_labels
            ), value


def render_page_lines(readings, catalog, scrapes):
    """Yield ``(instance, ts, line_no, metric, line_text, value)`` rows for each successful poll."""
    failed_polls = {
        (scrape["instance"], scrape["ts"]) for scrape in scrapes if not scrape["ok"]
    }
    decoded_readings = decode_all(
        wanted(readings, catalog, scrapes), catalog.with_overrides().metrics
    )
    metrics_by_seq = {
        decoded.reading["pdu_seq"]: decoded.metric for decoded in decoded_readings
    }
    pages = defaultdict(dict)
    sorted_samples = sorted(
        samples(readings, catalog, scrapes), key=lambda sample: sample[0]["pdu_seq"]
    )
    for reading, name, kind, key, value in sorted_samples:
        metric = metrics_by_seq[reading["pdu_seq"]]
        page = pages[reading["instance"], reading["ts"]]
        help_text = (metric.help_text or "").replace("\\", "\\\\").replace("\n", "\\n")
        if metric.metric_type in ("EnumAsInfo", "EnumAsStateSet", "Bits"):
            help_text += f" ({metric.metric_type})"
        elif metric.regex_extracts and re.search(
            "String|Address|Lldp", metric.metric_type
        ):
            help_text += " (regex extracted)"
        page.setdefault((name, 0, ""), (f"# HELP {name} {help_text}", None))
        page.setdefault((name, 1, ""), (f"# TYPE {name} {kind}", None))
        page.setdefault(
            (name, 2, key), (f"{name}{{{key}}}" if key else name, float(value))
        )
    for poll in pages.keys() - failed_polls:
        for line_no, sort_key in enumerate(sorted(pages[poll]), 1):
            yield *poll, line_no, sort_key[0], *pages[poll][sort_key]
