"""All log text here, including the cut-off and malformed lines, is made up for the tests."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest

from fleetlens.operators import (
    bundles,
    lines,
    log_index,
    message_templates,
    trace_logs,
    web_logs,
)
from fleetlens.plans.logs import jobs
from fleetlens.sources.text_files import read_log_files
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    run_reference_query,
    read_files_text,
    log_lines,
    read_published_table,
    rows,
    read_stored_rows,
    table,
    trace_line,
    write_fleet,
)

INGEST_JOBS = [
    jobs.web_log_ingest,
    jobs.trace_log_ingest,
    jobs.diagnostic_bundle_ingest,
]


def make_single_log_df(spark, log_type: str, *text: str):
    return table(spark, "log_lines", log_lines("a.log", list(text), log_type) * 2)


def test_web_lines_are_read_by_the_nearest_header(spark):
    log = make_single_log_df(
        spark,
        "web",
        "2025-02-25 10:00:00 a",
        "#Fields: date time c-ip",
        "2025-02-25 10:00:00 -",
        "2025-02-25 10:00:00  a",
        "2025-02-30 10:00:00 a",
        "",
        "#Fields: c-ip time date c-ip sc-status time-taken",
        "#Comment",
        "first 10:00:01 2025-02-25 second 20x 0012",
    )
    parsed = web_logs.parse_web_lines(log)
    assert rows(
        parsed, "line_no", "ts", "client_ip", "status", "time_taken", "error"
    ) == [
        (1, None, None, None, None, "NO_HEADER"),
        (3, at("2025-02-25 10:00:00"), None, None, None, None),
        (4, None, None, None, None, "FIELD_COUNT"),
        (5, None, None, None, None, "BAD_TIME"),
        (9, at("2025-02-25 10:00:01"), "first", None, 12, None),
    ]
    fields = {
        "c-ip": "first",
        "time": "10:00:01",
        "date": "2025-02-25",
        "sc-status": "20x",
        "time-taken": "0012",
    }
    assert parsed.where("line_no = 9").first()["fields"] == fields


def test_trace_times_run_straight_into_the_bias(spark):
    cases = {
        "10:00:00.12360": 60,
        "10:00:00.123-300": -300,
        "10:00:00.123+000": 0,
        "10:00:00.123": None,
        "10:00:00.12312345": None,
        "24:00:00.1230": None,
    }
    records = trace_logs.parse_trace_lines(
        make_single_log_df(spark, "trace", *[trace_line("m", time) for time in cases])
    )
    assert collect_column(records, "bias", order="line_no") == list(cases.values())
    assert set(collect_column(records, "local_ts", order="line_no")) == {
        at("2025-02-25 10:00:00.123"),
        None,
    }


def test_trace_records_may_span_lines(spark):
    log = make_single_log_df(
        spark,
        "trace",
        "dropped: no record has begun",
        *trace_line('first\n\n  "third" [ok]', severity="").split("\n"),
        "ignored after the tag",
        trace_line("cut off")[:-30],
        "stray",
        trace_line("a]LOG]!>b"),
        trace_line("", severity="3") + " trailing",
        trace_line("no such day", date="02-30-2025"),
        "second",
        "third",
        trace_line("leap day", date="02-29-2024"),
    )
    records = trace_logs.parse_trace_lines(log)
    assert rows(records, "line_no", "valid", "message", "severity", "raw_text") == [
        (2, True, 'first\n\n  "third" [ok]', None, None),
        (6, False, None, None, trace_line("cut off")[:-30] + "\nstray"),
        (8, False, None, None, trace_line("a]LOG]!>b")),
        (9, True, "", 3, None),
        (
            10,
            False,
            None,
            None,
            trace_line("no such day", date="02-30-2025") + "\nsecond\nthird",
        ),
        (13, True, "leap day", 1, None),
    ]


def make_fuzzed_logs(seed: int) -> list[dict]:
    """Logs with long records, tags broken across lines, rare headers, lost lines and copies."""
    chance, shipped = random.Random(seed), []
    for number in range(6):
        trace, web = [], []
        while len(trace) < 400:
            record = trace_line(
                "\n".join(
                    f"m{len(trace)}" for _ in range(chance.choice([1, 1, 1, 2, 3, 11]))
                )
            )
            record = record.replace(
                "Agent", chance.choice(["Agent"] * 6 + [">\nx", "a\nb"])
            )
            trace += chance.choice(
                [record] * 5 + [record[: chance.randrange(len(record))], "stray", ""]
            ).split("\n")
            header = chance.choice(
                [
                    "#Fields: date time c-ip",
                    "#Fields: date time sc-status",
                    "#Fields: date",
                ]
            )
            web += [header] * (chance.random() < 0.1) + [
                f"2025-02-25 10:00:00 {len(web)}"
            ] * 2
        shipped += log_lines(f"t{number}", trace, "trace") + log_lines(
            f"w{number}", web, "web"
        )
    return [
        row for row in shipped for _ in range(chance.choice([0, 1, 1, 1, 1, 1, 1, 2]))
    ]


@pytest.mark.parametrize(("block_bits", "seed"), [(0, 99), (2, 101), (2, 3), (7, 1006)])
@pytest.mark.parametrize("job", INGEST_JOBS[:2])
def test_the_size_of_a_block_does_not_matter(
    spark, tmp_path, monkeypatch, job, block_bits, seed
):
    monkeypatch.setattr(lines, "BLOCK_BITS", block_bits)
    data_dir = write_fleet(tmp_path, log_lines=make_fuzzed_logs(seed))
    assert_same_rows(job(spark, data_dir), run_reference_query(job.__name__, data_dir))


def test_bundle_folders(spark):
    cases = {
        "bundles/pc-a-2025-02-01-10-30/Logs/x.log": (
            "PC-A",
            at("2025-02-01 10:30"),
            "Logs/x.log",
        ),
        "bundles/pc-2025-02-30-10-30/x": (None, None, "x"),
        "bundles/-2025-02-01-10-30/x": (None, None, "x"),
        "bundles/pc-2025-02-01-10-30 copy/x": (None, None, "x"),
    }
    paths = [*cases, "bundles//x", "bundles/x", "bundles/x/", "web/a/b"]
    found = bundles.bundle_lines(
        table(spark, "log_lines", [log_lines(path, [""], "text")[0] for path in paths])
    )
    assert {
        row[0]: row[1:]
        for row in rows(found, "path", "machine", "collected_at", "file")
    } == cases


@pytest.fixture(scope="module")
def log_root(tiny_fleet, tmp_path_factory) -> Path:
    """The fleet's log lines as the files they were shipped from."""
    root = tmp_path_factory.mktemp("logs")
    files = defaultdict(dict)
    for row in read_stored_rows(tiny_fleet, "log_lines"):
        files[row["path"]][row["line_no"]] = row["line"]
    for path, numbered in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            "".join(f"{numbered[number]}\r\n" for number in sorted(numbered)).encode()
        )
    return root


@pytest.mark.parametrize("job", INGEST_JOBS)
def test_raw_files_load_like_their_lines_and_only_once(
    spark, tiny_fleet, log_root, tmp_path, job
):
    expected = run_reference_query(job.__name__, tiny_fleet)
    expected = expected.select(
        [name for name in expected.column_names if name != "host"]
    )
    assert_same_rows(
        job(spark, tiny_fleet, str(tmp_path), log_root=str(log_root)).drop("host"),
        expected,
    )
    assert_same_rows(job(spark, tiny_fleet, str(tmp_path)).drop("host"), expected)


def test_the_root_may_be_the_folder_of_hosts_itself(spark, tiny_fleet, log_root):
    loaded = jobs.web_log_ingest(spark, tiny_fleet, log_root=f"{log_root}/web/")
    assert_same_rows(loaded, run_reference_query("web_log_ingest", tiny_fleet))


def test_a_log_that_has_grown_adds_only_its_new_lines(spark, tmp_path):
    text = [
        "#Fields: date time c-ip",
        "2025-02-25 23:59:59 a",
        "bad line",
        "2025-02-26 00:00:00 b",
    ]
    for length in (3, 4):
        data_dir = write_fleet(
            tmp_path / f"in{length}", log_lines=log_lines("a.log", text[:length], "web")
        )
        loaded = jobs.web_log_ingest(spark, data_dir, str(tmp_path))
    assert collect_column(loaded, "client_ip", order="line_no") == ["a", None, "b"]
    assert (
        spark.read.parquet(
            f"{tmp_path}/web_log/section=accepted/day=2025-02-26"
        ).first()["fields"]["c-ip"]
        == "b"
    )
    quarantine = spark.read.parquet(f"{tmp_path}/web_log/section=quarantine")
    assert rows(quarantine, "raw_text", "error") == [("bad line", "FIELD_COUNT")]


def test_half_written_lines_count_once_as_they_now_stand(spark, tmp_path):
    header, request, record = (
        "#Fields: date time time-taken",
        "2025-02-25 10:00:00 123",
        trace_line("m"),
    )
    # For each log, its type, its lines, and how much of the last line is there at first.
    logs = {
        "web/h/bad at first": ("web", [header, request], 12),
        "web/h/wrong at first": ("web", [header, request, request], 22),
        "web/h/always bad": ("web", [header, request, "stray"], 2),
        "bundles/pc-2025-02-25-10-00/a.log": ("trace", [record, record], 20),
    }
    early, late = [], []
    for path, (log_type, text, written) in logs.items():
        early += log_lines(path, [*text[:-1], text[-1][:written]], log_type)
        late += log_lines(path, text, log_type)
    first = write_fleet(tmp_path / "a", log_lines=early)
    second = write_fleet(tmp_path / "b", log_lines=late)

    def check(job) -> None:
        loads = [
            job(spark, data_dir, str(tmp_path)) for data_dir in (first, second, first)
        ]
        assert_same_rows(loads[-1], run_reference_query(job.__name__, second))

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, INGEST_JOBS))


def test_raw_files_ingested_tables_and_lines_give_the_same_run(
    spark, tiny_fleet, log_root, tmp_path
):
    def check(source: str, folder: Path) -> None:
        output = tmp_path / source
        index = jobs.log_troubleshooting_run(
            spark, "unused", str(output), **{source: str(folder)}
        )
        assert_same_rows(index, expected["log_troubleshooting_run"])
        for name in log_index.COUNTED_SECTIONS:
            assert_same_rows(
                read_published_table(spark, output / "log_troubleshooting", name),
                expected[name],
            )
        rejected = rows(
            read_published_table(
                spark, output / "log_troubleshooting", "rejected_rows"
            ),
            "reason",
            "raw_text",
        )
        assert len(rejected) == sum(
            count for (count,) in rows(index, "rejected")
        ) and all(map(all, rejected))
        for job in (jobs.web_log_tail, jobs.successful_scans):
            assert_same_rows(
                job(spark, "unused", **{source: str(folder)}), expected[job.__name__]
            )

    expected = {
        name: run_reference_query(name, tiny_fleet)
        for name in ("log_troubleshooting_run", *log_index.COUNTED_SECTIONS)
    }
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(lambda job: job(spark, tiny_fleet, str(tmp_path)), INGEST_JOBS[:2])
        )
        list(pool.map(check, ("log_root", "ingested"), (log_root, tmp_path)))


def test_badly_named_bundles_are_reported(spark, tmp_path):
    paths = [
        "bundles/pc-2025-02-01-10-30/a",
        "bundles/renamed/a",
        "bundles/renamed/Logs/b",
    ]
    data_dir = write_fleet(
        tmp_path / "in",
        log_lines=[
            row for path in paths for row in log_lines(path, ["1", "2"], "text")
        ],
    )
    jobs.diagnostic_bundle_ingest(spark, data_dir, str(tmp_path))
    assert rows(
        read_published_table(spark, tmp_path / "badly_named_bundles", "folders")
    ) == [("renamed", 2, 4)]
    assert (tmp_path / "bundle_lines" / "day=2025-02-01").is_dir()


def test_written_records_are_in_order_parse_back_and_are_appended(
    spark, tiny_fleet, tmp_path
):
    printed = jobs.trace_log_write(spark, tiny_fleet, str(tmp_path))
    text = "".join(f"{record}\n" for _, _, record in rows(printed))
    assert read_files_text(tmp_path / "trace_text") == text

    place = ["path", "line_no", "host"]
    parsed_back = trace_logs.parse_trace_lines(
        read_log_files(spark, f"{tmp_path}/trace_text", "trace").lines
    )
    original = (
        jobs.trace_log_ingest(spark, tiny_fleet).where("valid").fillna({"severity": 0})
    )
    assert_same_rows(
        parsed_back.drop(*place, "raw_text", "raw_length"), original.drop(*place)
    )

    jobs.trace_log_write(spark, tiny_fleet, str(tmp_path))
    assert read_files_text(tmp_path / "trace_text") == text * 2


@pytest.mark.parametrize("count", [2, 1500])
def test_the_tail_is_taken_before_the_client_is_chosen(spark, count):
    entries = [
        f"2025-02-25 10:00:00 {'a' if number % 2 else 'b'}" for number in range(2000)
    ]
    log = make_single_log_df(
        spark, "web", "#Fields: date time c-ip", *entries, "bad line"
    )
    requests = web_logs.filter_valid_requests(web_logs.parse_web_lines(log))
    found = collect_column(
        web_logs.client_requests(requests, "a", count), "line_no", order="line_no"
    )
    assert found == list(range(2003 - count, 2002, 2))


@pytest.mark.parametrize("fleet", ["large_fleet", "damaged_fleet", "empty_fleet"])
def test_estimates_are_close_to_the_exact_figures(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    clients = defaultdict(list, {(None, None): []})
    times = defaultdict(list)
    for row in run_reference_query("web_requests", data_dir).to_pylist():
        if row["client_ip"] is not None:
            for group in [
                (row["server"], row["ts"].date()),
                (row["server"], None),
                (None, None),
            ]:
                clients[group].append(row["client_ip"])
        if row["uri"] is not None and row["time_taken"] is not None:
            times[row["server"], row["uri"].lower()].append(row["time_taken"])

    estimates = rows(jobs.approx_distinct_web_clients(spark, data_dir))
    assert len(estimates) == len(clients)
    for server, day, requests, estimate in estimates:
        assert requests == len(clients[server, day])
        assert estimate == pytest.approx(
            len(set(clients[server, day])), rel=0.03, abs=1
        )

    latencies = rows(jobs.approx_request_latency(spark, data_dir))
    assert len(latencies) == len(times)
    for server, uri, requests, *quantiles in latencies:
        values = sorted(times[server, uri])
        assert requests == len(values)
        for share, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            below = bisect_left(values, value)
            up_to = bisect_right(values, value)
            assert (
                below < up_to
                and below <= (share + 0.002) * requests + 1
                and up_to >= (share - 0.002) * requests - 1
            )


def test_templates_mask_values_learn_parameters_and_rank_by_devices(spark):
    owners = ["ash", "birch", "cedar", "elm", "fir", "oak"]
    shipped = []
    for number, owner in enumerate(owners):
        text = [
            trace_line(
                f"Access denied for {owner} to C:\\Data\\{owner} (0x8007000{number})",
                severity="3",
            ),
            trace_line(
                f"Service is {'running' if number % 2 else 'stopped'}",
                severity="2" if number < 4 else "1",
            ),
            *[trace_line(f"Reached 192.0.2.{number} in  {n}.5 s") for n in range(3)],
        ]
        shipped += log_lines(f"{owner}.log", text, "trace", host=f"pc{number}")
    ranked = message_templates.rank_templates(
        trace_logs.trace_records(table(spark, "log_lines", shipped))
    )
    assert rows(
        ranked,
        "rank",
        "template",
        "devices_affected",
        "devices",
        "records",
        "warnings",
        "errors",
    ) == [
        (None, "Reached <*> in <*> s", 0, 6, 18, 0, 0),
        (1, "Access denied for <*> to <*> (<*>)", 6, 6, 6, 0, 6),
        (2, "Service is running", 2, 3, 3, 2, 0),
        (2, "Service is stopped", 2, 3, 3, 2, 0),
    ]


def test_many_frequent_messages_stay_apart_while_names_are_masked(spark):
    names = ["".join(letters) for letters in product("abcdefghij", "klmno")]
    failures = [f"Failed to do{name} the{name}" for name in names] + [
        f"Cannot {verb} {noun}" for verb, noun in names
    ]
    logged = [
        (f"pc{n % 3}", failure + f"\n in step {names[n]}" * n)
        for failure in failures
        for n in range(12)
    ]
    logged += [
        (name, f"Failed to authenticate {name}") for name in names for _ in range(120)
    ]
    records = spark.createDataFrame(logged, "host STRING, message STRING").selectExpr(
        "*", "3 AS severity", "current_timestamp() AS local_ts"
    )
    assert rows(
        message_templates.rank_templates(records), "template", "records"
    ) == sorted(
        [*((failure, 12) for failure in failures), ("Failed to authenticate <*>", 6000)]
    )


@pytest.mark.parametrize("repeats", [1, 50])
def test_repeating_the_records_leaves_the_templates_unchanged(spark, repeats):
    records = spark.range(1000 * repeats).selectExpr(
        "concat('pc', id % 1000 div 200) AS host",
        "concat('Logon failed for user ', translate(id % 200, '0123456789', 'abcdefghij')) AS message",
        "3 AS severity",
        "current_timestamp() AS local_ts",
    )
    assert rows(message_templates.rank_templates(records), "template") == [
        ("Logon failed for user <*>",)
    ]


@pytest.mark.parametrize("fleet", ["small_fleet", "damaged_fleet", "empty_fleet"])
def test_few_templates_account_for_every_record(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    templates = (
        jobs.trace_message_templates(spark, data_dir).drop("last_seen").toPandas()
    )
    records = (
        run_reference_query("trace_log_ingest", data_dir).to_pandas().query("valid")
    )
    assert templates["records"].sum() == len(records)
    assert templates["errors"].sum() == (records["severity"] == 3).sum()
    assert templates["template"].is_unique and templates["records"].nlargest(
        30
    ).sum() >= 0.99 * len(records)
