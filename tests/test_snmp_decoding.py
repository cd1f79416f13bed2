"""SNMP decoding tests. The catalogue and all readings, including malformed ones, are synthetic."""

import json
import random
from dataclasses import asdict, replace
from decimal import Decimal

import pytest

from tests.brute_force import snmp as decoding
from tests.support import assert_same_rows, at, table, collect_sorted_tuples
from wiresift.operators.snmp.catalog import (
    INDEX_TYPES,
    METRIC_TYPES,
    Catalog,
    CatalogError,
    DynamicFilter,
    Index,
    Lookup,
    Metric,
    Module,
    Override,
    RegexRule,
    StaticFilter,
)
from wiresift.operators.snmp.indexes import decode_indexes, index_labels
from wiresift.operators.snmp.matching import match_metrics
from wiresift.operators.snmp.samples import find_invalid_readings
from wiresift.operators.snmp.selection import filter_static_indexes
from wiresift.plans.poll_pages import PollPages
from wiresift.plans.snmp_samples import reprocess_readings, decode_fleet, load_walks
from wiresift.scratch import ScratchTables
from wiresift.sources.catalog import read_catalog, read_targets
from wiresift.sources.catalog_yaml import format_catalog, parse_catalog
from wiresift.streaming.replay import replay_batch
from wiresift.streaming.snmp import SampleStream

ROW_INDEX = Index("row", "gauge")
NAME = Lookup(["row"], "name", "1.9.1", "DisplayString")
STATES = {0: "idle", 1: "busy", 9: "lost"}
RESPONSE_VALUES = [
    *(("Integer", "int_value", Decimal(number)) for number in (0, 1, 1, 2, 3, 5, -4)),
    ("Counter64", "int_value", Decimal(2**64 - 1)),
    ("OpaqueDouble", "float_value", 2.5e-9),
    ("ObjectIdentifier", "text_value", ".1.3.6"),
    ("IPAddress", "text_value", "192.0.2.7"),
    *(
        ("OctetString", "bytes_value", text)
        for text in (b"", b"47 V", b'a"\\\n', b"\xc0\x80\x01")
    ),
    ("OctetString", "bytes_value", b"02/28/2025"),
    ("OctetString", "bytes_value", bytes([7, 233, 2, 28, 23, 59, 59, 0])),
    ("Null", "int_value", None),
    ("NoSuchInstance", "int_value", None),
]


def reading(pdu_seq, oid, response=RESPONSE_VALUES[1], instance="edge", seconds=0):
    wire_type, column, value = response
    values = dict.fromkeys(["int_value", "float_value", "text_value", "bytes_value"])
    scrape = dict(instance=instance, module_name="lab", ts=at(seconds))
    return (
        dict(scrape, pdu_seq=pdu_seq, oid=oid, wire_type=wire_type)
        | values
        | {column: value}
    )


def make_varied_catalog():
    """Build a catalogue with one metric per value type, index type and label lookup variant."""
    regex_rules = [
        RegexRule("V", r"(\d+) (V)", "$2"),
        RegexRule("V", r"(\d+) V"),
        RegexRule("", "(.*)"),
    ]
    slot = Lookup(["row"], "slot", "1.9.2", "gauge")
    port = Index("port", "gauge")
    lookup_chains = [
        [
            NAME,
            slot,
            Lookup(["slot"], "site", "1.9.1", "OctetString"),
            Lookup([], "slot"),
        ],
        [
            replace(slot, label_name="row"),
            NAME,
            Lookup(["absent"], "gone", "1.9.1", "gauge"),
        ],
        [Lookup(["row"], "peer", "1.9.3", "InetAddress")],
        [Lookup(["port", "row"], "queue", "1.9.4", "PhysAddress48")],
    ]
    indexes = [
        Index("key", index_type, enum_values=STATES)
        for index_type in sorted(INDEX_TYPES)
    ]
    indexes += [
        Index("key", "OctetString", 2),
        Index("key", "DisplayString", implied=True),
    ]
    metric_configs = [
        *(
            dict(metric_type=metric_type, index_defs=[ROW_INDEX])
            for metric_type in sorted(METRIC_TYPES)
        ),
        *(dict(metric_type="gauge", index_defs=[index, port]) for index in indexes),
        *(
            dict(metric_type="LldpPortId", index_defs=[ROW_INDEX, port], lookups=chain)
            for chain in lookup_chains
        ),
        dict(
            metric_type="DisplayString",
            index_defs=[ROW_INDEX],
            regex_extracts=regex_rules,
        ),
    ]
    base_config = dict(
        enum_values=STATES, datetime_pattern="%m/%d/%Y", value_scale=2, value_offset=-1
    )
    metrics = [
        Metric("lab", f"1.5.{i}", f"m-{i}", **base_config, **config)
        for i, config in enumerate(metric_configs, 1)
    ]
    module = Module(
        "lab",
        walk_oids=["1.5", "1.5.1", "1.9"],
        static_filters=[StaticFilter(["1.5.4"], ["1", "2.1"])],
        dynamic_filters=[
            DynamicFilter("1.9.1", ["1.5.17", "1.5.18"], ["1", "V"]),
            DynamicFilter("1.9.2", ["1.5.18"], ["^[0-3]$"]),
        ],
        overrides=[
            Override("m-7", new_name="renamed", new_type="counter"),
            Override("m-25", True),
        ],
    )
    return Catalog([*metrics, Metric("lab", "1.5.4.1", "hidden", "gauge")], [module])


def generate_fuzzed_readings(catalog, count):
    rng = random.Random(11)
    column_oids = [metric.oid for metric in catalog.metrics] + [
        f"1.9.{n}" for n in (1, 2, 3, 4)
    ] * 3
    for pdu_seq in rng.sample(range(count), count):
        length = rng.choice([0, 1, 1, 1, 2, 2, 7])
        arcs = rng.choices([0, 1, 1, 1, 2, 2, 3, 65, 200, 300], k=length)
        oid = ".".join([rng.choice([*column_oids, "1.50"]), *map(str, arcs)])
        scrape = rng.choice(["hub", "hub", "edge", "stray"]), rng.choice([0, 300])
        yield reading(pdu_seq, oid, rng.choice(RESPONSE_VALUES), *scrape)


def test_fuzzed_readings_match_reference_decoder(
    spark, tmp_path, nothing_fits_a_broadcast
):
    catalog = make_varied_catalog()
    readings = list(generate_fuzzed_readings(catalog, 6000))
    scrapes = [
        dict(instance="edge", module_name="lab", ts=at(0), ok=False),
        dict(
            instance="hub",
            module_name="lab",
            ts=at(0),
            ok=True,
            failed_filter_oids=["1.9.2"],
        ),
    ]
    targets = [
        dict(
            target_seq=2,
            instance="hub",
            labels={"site": "north", "instance": "x", "job": ""},
        ),
        dict(target_seq=1, instance="hub", labels={"job": "replaced"}),
        dict(target_seq=3, instance="edge", labels=None),
    ]
    fleet_dfs = table(spark, "snmp_scrapes", scrapes), table(
        spark, "snmp_targets", targets
    )
    tables = decode_fleet(
        table(spark, "snmp_pdus", readings), catalog, *fleet_dfs, str(tmp_path)
    )

    samples = decoding.samples(readings, catalog, scrapes, targets)
    expected = [(source["pdu_seq"], *sample) for source, *sample in samples]
    columns = "pdu_seq", "metric", "kind", "series_key", "sample_value"
    assert_same_rows(collect_sorted_tuples(tables.samples.read(), *columns), expected)
    selected_readings = decoding.wanted(readings, catalog, scrapes)
    decoded = decoding.decode_all(selected_readings, catalog.with_overrides().metrics)
    expected_rejects = sorted(
        (result.reading["pdu_seq"], result.fault) for result in decoded if result.fault
    )
    assert (
        collect_sorted_tuples(tables.rejects.read(), "pdu_seq", "reason")
        == expected_rejects
    )
    assert {reason for _, reason in expected_rejects} == {
        "bad_index_text",
        "not_bytes",
        "bad_time",
    }


def test_index_labels_by_type(spark):
    cases = [
        ("gauge", "", "0"),
        ("PhysAddress48", ".10.255.256", "0A:FF:00:00:00:00"),
        ("OctetString", ".2.171.205.9", "0xABCD"),
        ("OctetString", ".0", ""),
        ("DisplayString", ".2.195.169", "é"),
        ("DisplayString", ".1.195", None),
        ("OctetString", ".65536.171", "0xAB" + "00" * 65_535),
        ("DisplayString", ".4000000000.65", None),
        ("InetAddress", ".1.4.192.0.2.1", "192.0.2.1"),
        ("InetAddress", ".9.2.10.11.12", "0x09020A0B"),
        ("InetAddressMissingSize", ".9.10.11", "0x090A0B"),
        ("LldpPortId", ".5.2.103.101", "ge"),
    ]
    metrics = [
        Metric("lab", f"1.{i}", "m", "gauge", index_defs=[Index("key", index_type)])
        for i, (index_type, _, _) in enumerate(cases)
    ]
    readings = [reading(i, f"1.{i}{arcs}") for i, (_, arcs, _) in enumerate(cases)]
    matched_df = match_metrics(table(spark, "snmp_pdus", readings), metrics)
    labels_df = index_labels(decode_indexes(matched_df, metrics), metrics)
    assert collect_sorted_tuples(labels_df, "pdu_seq", "label_value") == list(
        enumerate(case[2] for case in cases)
    )


@pytest.fixture
def small_fleet(spark):
    metrics = [
        Metric(
            "lab", "1.5.1", "octets", "counter", index_defs=[ROW_INDEX], lookups=[NAME]
        ),
        Metric("lab", "1.5.2", "flags", "Bits"),
    ]
    catalog = Catalog(metrics, [Module("lab", ["1"]), Module("unused")])
    return catalog, table(spark, "snmp_scrapes", []), table(spark, "snmp_targets", [])


def test_decoding_rerun_does_not_create_duplicates(spark, tmp_path, small_fleet):
    readings = [
        reading(1, "1.5.1.1"),
        reading(2, "1.5.2.0"),
        reading(3, "1.5.1.1", seconds=300),
    ]
    for count, modules in [(3, ["unused"]), (2, None), (3, ["lab"])]:
        readings_df = table(spark, "snmp_pdus", readings[:count])
        tables = decode_fleet(readings_df, *small_fleet, str(tmp_path), modules)
        assert tables.samples.read().isEmpty() == (modules == ["unused"])
    assert collect_sorted_tuples(tables.samples.read(), "pdu_seq") == [(1,), (3,)]
    assert collect_sorted_tuples(tables.rejects.read(), "pdu_seq", "int_value") == [
        (2, 1)
    ]


def test_stream_buffers_incomplete_scrapes(spark, tmp_path, small_fleet):
    name_reading = reading(2, "1.9.1.1", ("OctetString", "bytes_value", b"uplink"))
    catalog, scrapes_df, targets_df = small_fleet
    for batch in ([reading(1, "1.5.1.1")], [name_reading, reading(3, "1.5.1.1")]):
        job = SampleStream(
            spark, str(tmp_path), catalog, lambda: scrapes_df, lambda: targets_df
        )
        replay_batch(table(spark, "snmp_pdus", batch), f"{tmp_path}/inbox", job.writer)
        assert job.tables.samples.read().isEmpty()
    job.finish()
    job.finish()
    series_key = 'instance="edge",job="snmp",name="uplink",row="1"'
    assert collect_sorted_tuples(
        job.tables.samples.read(), "pdu_seq", "series_key"
    ) == [(3, series_key)]
    assert job.held(job.open_scrapes).isEmpty()


def test_stream_excludes_scrapes_that_fail_after_startup(spark, tmp_path, small_fleet):
    (catalog, _, targets_df), scrapes = small_fleet, []
    loaders = lambda: table(spark, "snmp_scrapes", scrapes), lambda: targets_df
    job = SampleStream(spark, str(tmp_path), catalog, *loaders)
    scrapes.append(dict(instance="edge", module_name="lab", ts=at(0), ok=False))
    readings = [reading(1, "1.5.1.1"), reading(2, "1.5.1.1", instance="hub")]
    job.process(table(spark, "snmp_pdus", readings), batch_id=0, end_of_input=True)
    assert collect_sorted_tuples(job.tables.samples.read(), "pdu_seq") == [(2,)]


def test_oversized_index_is_rejected_as_index_too_long(spark):
    metrics = [
        Metric("lab", "1.1", "m", "gauge", index_defs=[Index("key", "OctetString")])
    ]
    readings_df = table(
        spark, "snmp_pdus", [reading(1, "1.1.65536"), reading(2, "1.1.4000000000")]
    )
    rejects_df = find_invalid_readings(readings_df, metrics)
    assert collect_sorted_tuples(rejects_df, "pdu_seq", "reason") == [
        (2, "index_too_long")
    ]


def test_static_filters_use_single_join_for_many_and_nested_oids(spark, capsys):
    filters = [StaticFilter([f"1.{n}" for n in range(1500)], ["1", "2.1", "2.2"])]
    filters.append(StaticFilter(["1.7.2"], ["2"]))
    catalog = Catalog(modules=[Module("lab", static_filters=filters)])
    included_oids = ["1.1499.1", "1.1500.9", "1.6.2.1", "1.7", "1.7.2.2"]
    excluded_oids = ["1.0.10", "1.7.2.1"]
    readings_df = table(
        spark, "snmp_pdus", [reading(0, oid) for oid in included_oids + excluded_oids]
    )
    filtered_df = filter_static_indexes(readings_df, catalog)
    filtered_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert collect_sorted_tuples(filtered_df, "oid") == [
        (oid,) for oid in included_oids
    ]


def test_reprocessing_replaces_only_input_scrapes(spark, tmp_path, small_fleet):
    pytest.importorskip("yaml")
    updated_catalog = parse_catalog("""
        modules:
          lab:
            walk: [1]
            metrics:
            - {name: octets, oid: 1.5.1, type: counter, indexes: [{labelname: row, type: gauge}]}
            - {name: flags, oid: 1.5.2, type: Bits}
            filters: {static: [{targets: [octets], indices: [1]}]}
            overrides:
              octets: {scale: 8}
              flags: {type: DisplayString, regex_extracts: {Set: [{regex: '([[:digit:]])'}]}}
    """)
    catalog, *fleet_dfs = small_fleet
    readings = [
        reading(n, oid) for n, oid in enumerate(["1.5.1.1", "1.5.1.2", "1.5.2.0"])
    ]
    other_readings = [reading(3, "1.5.1.2", instance="hub")]
    all_readings_df = table(spark, "snmp_pdus", readings + other_readings)
    tables = decode_fleet(all_readings_df, catalog, *fleet_dfs, str(tmp_path))
    first_run_changes = [
        (0, "changed", 1.0, 8.0),
        (1, "removed", 1.0, None),
        (2, "added", None, 1.0),
    ]
    for expected in (first_run_changes, []):
        changes_df = reprocess_readings(
            table(spark, "snmp_pdus", readings),
            updated_catalog,
            *fleet_dfs,
            str(tmp_path),
        )
        assert (
            collect_sorted_tuples(
                changes_df, "pdu_seq", "change", "old_value", "new_value"
            )
            == expected
        )
        assert collect_sorted_tuples(
            tables.samples.read(), "pdu_seq", "sample_value"
        ) == [(0, 8), (2, 1), (3, 1)]
        assert tables.rejects.read().isEmpty()


def test_reprocessing_does_not_write_labelled_samples_to_scratch(
    spark, tmp_path, small_fleet, monkeypatch
):
    def spy_store(scratch, df, *partition_by):
        scratch_columns.append(df.columns)
        return original_store(scratch, df, *partition_by)

    scratch_columns = []
    original_store = ScratchTables.store
    catalog, *fleet_dfs = small_fleet
    days = range(5)
    octet_readings = [reading(day, "1.5.1.1", seconds=86400 * day) for day in days]
    readings_df = table(spark, "snmp_pdus", [*octet_readings, reading(9, "1.9.1.1")])
    tables = decode_fleet(readings_df, catalog, *fleet_dfs, str(tmp_path))
    scaled_catalog = replace(
        catalog, metrics=[replace(metric, value_scale=8) for metric in catalog.metrics]
    )
    monkeypatch.setattr(ScratchTables, "store", spy_store)
    changes_df = reprocess_readings(
        readings_df, scaled_catalog, *fleet_dfs, str(tmp_path)
    )

    assert collect_sorted_tuples(changes_df, "pdu_seq", "old_value", "new_value") == [
        (day, 1, 8) for day in days
    ]
    samples_df = tables.samples.read().selectExpr(
        "pdu_seq", "labels.name", "sample_value"
    )
    assert collect_sorted_tuples(samples_df) == [
        (day, None if day else "1", 8) for day in days
    ]
    assert not any("labels" in columns for columns in scratch_columns)
    assert sum("cells" in columns for columns in scratch_columns) == 1


def test_reprocessing_overwrites_whole_days_without_joining_samples_to_scrapes(
    spark, tmp_path, small_fleet, monkeypatch
):
    def spy_join(df, other, on=None, how=None):
        if "series_key" in df.columns:
            sample_join_types.append(how)
        return original_join(df, other, on, how)

    catalog, *fleet_dfs = small_fleet
    daily_readings = [reading(0, "1.5.1.1"), reading(1, "1.5.1.2", seconds=86400)]
    readings_df = table(spark, "snmp_pdus", daily_readings)
    tables = decode_fleet(readings_df, catalog, *fleet_dfs, str(tmp_path))
    first_row_filter = StaticFilter(["1.5.1"], ["1"])
    scale_override = Override("octets", value_scale=8)
    updated_catalog = replace(
        catalog,
        modules=[
            Module("lab", ["1"], [], [first_row_filter], overrides=[scale_override])
        ],
    )
    sample_join_types = []
    original_join = type(readings_df).join
    monkeypatch.setattr(type(readings_df), "join", spy_join)
    changes_df = reprocess_readings(
        readings_df, updated_catalog, *fleet_dfs, str(tmp_path)
    )

    assert collect_sorted_tuples(changes_df, "pdu_seq", "old_value", "new_value") == [
        (0, 1, 8),
        (1, 1, None),
    ]
    assert collect_sorted_tuples(tables.samples.read(), "pdu_seq", "sample_value") == [
        (0, 8)
    ]
    assert sample_join_types == ["full"]


def test_catalog_yaml_round_trip(spark):
    pytest.importorskip("yaml")
    catalogs = make_varied_catalog(), parse_catalog(
        format_catalog(make_varied_catalog())
    )
    original, round_tripped = (
        json.loads(json.dumps(asdict(catalog))) for catalog in catalogs
    )
    assert original == round_tripped
    with pytest.raises(CatalogError, match="unsupported directive"):
        parse_catalog("modules: {lab: {overrides: {date: {datetime_pattern: '%Q'}}}}")


def test_pages_are_fetched_by_poll_and_overwritten_on_rerun(spark, tmp_path):
    metrics = [
        Metric(
            "lab", "1.1", "octets", "counter", "In\\out\nbytes", index_defs=[ROW_INDEX]
        ),
        Metric("lab", "1.2", "load", "gauge"),
    ]
    catalog = Catalog(metrics, [Module("lab", ["1"])])
    pages = PollPages(spark, f"{tmp_path}/pages")
    edge_readings = [
        reading(n, oid) for n, oid in enumerate(["1.1.2", "1.1.10", "1.2.0"])
    ]
    hub_readings = [reading(3, "1.2.0", instance="hub")]
    pages.export(
        table(spark, "snmp_pdus", edge_readings + hub_readings),
        catalog,
        table(spark, "snmp_scrapes", []),
    )
    assert pages.fetch("hub", at(0)) == "# HELP load \n# TYPE load gauge\nload 1.0\n"

    failed_scrape = dict(instance="hub", module_name="other", ts=at(0), ok=False)
    failed_scrapes_df = table(spark, "snmp_scrapes", [failed_scrape])
    pages.export(table(spark, "snmp_pdus", hub_readings), catalog, failed_scrapes_df)
    assert pages.fetch("hub", at(0)) == ""
    assert pages.fetch("edge", at(0)).splitlines()[3:] == [
        r"# HELP octets In\\out\nbytes",
        "# TYPE octets counter",
        'octets{row="10"} 1.0',
        'octets{row="2"} 1.0',
    ]


def test_load_walks_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        "# comment",
        "1.1|2| -7 # note",
        "1.2|4|a|b # kept ",
        "1.3|4x|c0FF",
        "1.4|65:numeric|min=1,initial=5,value=6",
        "1.5|4x|abc",
        ".1.6|2|1",
        "1.7|99|1",
        "1.8|2",
    ]
    (tmp_path / "walks").mkdir()
    (tmp_path / "walks" / "edge.snmprec").write_bytes("\r\n".join(lines).encode())
    readings_df = load_walks(spark, f"{tmp_path}/walks", f"{tmp_path}/unreadable")
    assert collect_sorted_tuples(
        readings_df, "line_no", "wire_type", "int_value", "bytes_value"
    ) == [
        (2, "Integer", -7, None),
        (3, "OctetString", None, b"a|b # kept "),
        (4, "OctetString", None, b"\xc0\xff"),
        (5, "Counter32", 5, None),
    ]
    expected_errors = list(
        enumerate(["bad_value", "bad_oid", "unknown_tag", "missing_field"], 6)
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/unreadable"), "line_no", "problem"
        )
        == expected_errors
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (dict(metric_type="Histogram"), "unknown type"),
        (dict(index_defs=[Index("key", "Bits")]), "unknown index type"),
        (dict(regex_extracts=[RegexRule("", "(")]), "bad regex"),
        (dict(lookups=[replace(NAME, oid=".1.2")]), "malformed OID"),
        (dict(datetime_pattern="%Q"), "unsupported directive"),
    ],
)
def test_invalid_catalog_raises_error(spark, change, complaint):
    with pytest.raises(CatalogError, match=complaint):
        Catalog([replace(Metric("lab", "1.1", "m", "gauge"), **change)])


def test_catalog_and_targets_load_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "modules.yml").write_text("""
        modules:
          lab:
            walk: [1.10]
            filters: [{oid: 1.9.1, targets: [1.10.1], values: [1]}]
            metrics:
            - name: power
              oid: 1.10.1
              type: DisplayString
              scale: 0.5
              enum_values: {1: on}
              indexes: [{labelname: row, type: OctetString, implied: true}]
              lookups: [{labels: [row], labelname: name, oid: 1.9.1, type: DisplayString}]
              regex_extracts: {Volts: [{regex: (.*) V}]}
    """)
    (tmp_path / "targets.yml").write_text(
        "[{targets: [a, b], labels: {rack: 7}}, {targets: [a]}]"
    )
    catalog = read_catalog(spark, f"{tmp_path}/modules.yml")
    expected = replace(
        Metric(
            "lab",
            "1.10.1",
            "power",
            "DisplayString",
            enum_values={1: "on"},
            value_scale=0.5,
        ),
        index_defs=[Index("row", "OctetString", implied=True)],
        lookups=[NAME],
        regex_extracts=[RegexRule("Volts", "(.*) V", "$1")],
    )
    filters = [DynamicFilter("1.9.1", ["1.10.1"], ["1"])]
    assert catalog == Catalog(
        [expected], [Module("lab", ["1.10"], dynamic_filters=filters)]
    )
    targets = collect_sorted_tuples(read_targets(spark, f"{tmp_path}/targets.yml"))
    assert targets == [(0, "a", {"rack": "7"}), (1, "b", {"rack": "7"}), (2, "a", {})]
