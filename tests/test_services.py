"""Tests for weather and model service calls. URLs, API keys and responses are fake; no network requests are made."""

import io
import json
import math
from datetime import timedelta
from urllib.error import HTTPError, URLError
from urllib.request import Request
from urllib.response import addinfourl

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    NAN,
    NOON,
    create_df,
    reading,
    make_reply,
    collect_sorted,
    write_inputs,
)
from tests.work import measured_work
from tilth.plans.advice.requests import (
    advice_context,
    advise_farm,
    answer_requests,
    farm_advice,
    hosted_model_advice,
    single_farm_advice,
)
from tilth.plans.advice.texts import rule_of_thumb
from tilth.plans.weather.live import live_weather_fetch, with_live_weather
from tilth.plans.weather.replies import parse_replies
from tilth.sources import services
from tilth.sources.services import (
    HostedModel,
    HttpClient,
    WeatherService,
    ask,
    send_request,
)

URL = "https://service.invalid/v1"


def make_stub_client(*responses):
    """Return a stub client that replays the responses in order, and a list that records its requests."""
    sent_requests, remaining = [], list(responses)

    def send(request, timeout):
        sent_requests.append(request)
        return remaining.pop(0)

    return HttpClient(first_pause=0, send=send), sent_requests


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (addinfourl(io.BytesIO("é".encode()), {}, URL, 200), (200, "é")),
        (HTTPError(URL, 401, "refused", {}, None), (401, None)),
        (URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_send_request_returns_status_and_body_without_raising(
    monkeypatch, outcome, expected
):
    def stub_urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(services, "urlopen", stub_urlopen)
    assert send_request(Request(URL), 1) == expected


@pytest.mark.parametrize("statuses", [[200], [404], [None, 429, 200], [503, 503, 503]])
def test_only_transient_errors_are_retried(statuses):
    client, sent_requests = make_stub_client(*((status, None) for status in statuses))
    assert client(Request(URL)) == (statuses[-1], None)
    assert len(sent_requests) == len(statuses)


def test_weather_service_encodes_url_and_omits_api_key_from_repr():
    client, sent_requests = make_stub_client((200, "{}"))
    service = WeatherService(URL, "made up&key", client=client)
    assert service(20.5, 78.25) == {"has_key": True, "http_status": 200, "body": "{}"}
    assert (
        sent_requests[0].full_url
        == f"{URL}?lat=20.5&lon=78.25&units=metric&appid=made+up%26key"
    )
    assert "made up" not in repr(service)


def test_hosted_model_success_retry_exhaustion_and_auth_error():
    body = json.dumps({"choices": [{"message": {"content": "- lime"}}]})
    client, sent_requests = make_stub_client(
        (200, body), *[(503, None)] * 3, (401, None)
    )
    model = HostedModel(URL, "some-model", {"Authorization": "Bearer made-up"}, client)
    assert ask(model, "Help?") == {"advice": "- lime", "advice_status": "ok"}
    assert ask(model, "Again?") == {
        "advice": None,
        "advice_status": "Service Unavailable",
    }
    assert json.loads(sent_requests[0].data) == {
        "model": "some-model",
        "messages": [{"role": "user", "content": "Help?"}],
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"
    with pytest.raises(RuntimeError, match="401"):
        model("Once more?")


def test_live_weather_fetches_each_location_once_and_records_failures(spark):
    call_count = spark.sparkContext.accumulator(0)

    def stub_service(lat, lon):
        call_count.add(1)
        status = {1.0: 200, 2.0: 500}.get(lat)
        return {
            "has_key": lat != 4.0,
            "http_status": status,
            "body": '{"main": {"temp": 30}}',
        }

    locations = [
        (1.0, 1.0),
        (1.0, 1.0),
        (2.0, 1.0),
        (3.0, 1.0),
        (4.0, 1.0),
        (0.0, 0.0),
        (NAN, None),
    ]
    farms_df = create_df(
        spark,
        "id int, lat double, lon double",
        [(i, *coords) for i, coords in enumerate(locations)],
    )
    weather_df = with_live_weather(farms_df, stub_service, threads=1)
    statuses = [
        "ok",
        "ok",
        "API Error",
        "Connection Error",
        "Key Missing",
        "No Position",
        "No Position",
    ]
    assert collect_sorted(weather_df, "id", "status") == list(enumerate(statuses))
    assert collect_sorted(weather_df.dropna(subset="temp"), "id", "temp") == [
        (0, 30.0),
        (1, 30.0),
    ]
    assert call_count.value == 4


def test_advice_handles_weather_failures_and_unknown_farms(spark):
    readings = [
        reading(1, ts=NOON - timedelta(days=20), temperature=99.0),
        reading(
            2, ts=NOON - timedelta(days=19), temperature=20.0, ph=5.0, region="Old"
        ),
        reading(3, temperature=20.7, ph=6.0),
    ]
    requests = [
        (1, "FARM_1", NOON, 1),
        (1, "FARM_1", NOON, 1),
        (2, "FARM_1", NOON, 2),
        (3, "farm_1", NOON, 1),
    ]
    advice_df = answer_requests(
        create_df(spark, "advice_requests", requests),
        create_df(spark, "farm_readings", readings),
        create_df(
            spark, "weather_replies", [make_reply(1), make_reply(2, http_status=503)]
        ),
        lambda prompt: prompt.upper(),
        threads=2,
    )
    weather_ok, weather_failed, unknown_farm = advice_df.orderBy("request_id").collect()
    assert weather_ok[:7] == (1, "FARM_1", "rice", 20.35, 5.5, 21.5, None)
    for line in (
        "Crop: rice",
        "Region: North",
        "- Temp: 20.4°C",
        "- Current Temp: 21.5°C",
        "- Humidity: 60%",
    ):
        assert line in weather_ok.prompt.splitlines()
    assert "- Current Temp: N/A°C" in weather_failed.prompt
    assert [row.advice for row in (weather_ok, weather_failed)] == [
        row.prompt.upper() for row in (weather_ok, weather_failed)
    ]
    assert unknown_farm == (3, "farm_1", *[None] * 9)


def test_duplicate_prompts_are_sent_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    def stub_model(prompt):
        call_count.add(1)
        return "- wait"

    requests_df = create_df(
        spark,
        "advice_requests",
        [(request_id, "FARM_1", NOON, None) for request_id in range(50)],
    )
    readings_df = create_df(spark, "farm_readings", [reading(1)])
    replies_df = create_df(spark, "weather_replies", [])
    advice_df = answer_requests(requests_df, readings_df, replies_df, stub_model)
    assert (
        collect_sorted(advice_df, "advice")
        == collect_sorted(advice_df, "advice")
        == [("- wait",)] * 50
    )
    assert call_count.value == 1


def test_advice_uses_latest_reading_even_with_null_region_and_keeps_unmatched_requests(
    spark,
):
    latest = reading(3, ts=NOON, region=None, temperature=NAN)
    readings = [
        reading(1, ts=NOON - timedelta(days=1)),
        reading(2, ts=NOON),
        latest,
        latest,
        reading(4, label=""),
    ]
    readings += [reading(5, farm_id=None), reading(6, label=None), reading(7, ts=None)]
    requests = [
        (1, "FARM_1", NOON, None),
        (1, "FARM_1", NOON, None),
        (2, None, NOON, 1),
        (3, "", NOON, 1),
    ]
    tables = {
        "advice_requests": requests,
        "farm_readings": readings,
        "weather_replies": [make_reply(1), make_reply(1)],
    }
    advice_df = answer_requests(
        *(create_df(spark, *table) for table in tables.items()), lambda prompt: prompt
    )
    unlabelled, rice, *unmatched = collect_sorted(
        advice_df, "request_id", "label", "avg_temp", "prompt", "advice"
    )
    assert (
        unlabelled[:3] == (1, "", 25.0)
        and "Region: North" in unlabelled[3]
        and unlabelled[3] == unlabelled[4]
    )
    assert (
        rice[:3] == (1, "rice", 25.0)
        and "Region: N/A" in rice[3]
        and rice[3] == rice[4]
    )
    assert unmatched == [(2, None, None, None, None), (3, None, None, None, None)]


def test_advice_does_not_shuffle_unused_coordinates(spark):
    def measure_shuffle_bytes(jitter):
        locations = [
            {"lat": 20 + jitter * math.sin(day), "lon": 78 + jitter * math.cos(day)}
            for day in range(2000)
        ]
        readings = [
            reading(day, ts=NOON - timedelta(days=day), **coords)
            for day, coords in enumerate(locations)
        ]
        tables = {
            "advice_requests": [(1, "FARM_1", NOON, 1)],
            "farm_readings": readings,
            "weather_replies": [make_reply(1)],
        }
        with measured_work(spark) as metrics:
            answer_requests(
                *(create_df(spark, *table) for table in tables.items()), rule_of_thumb
            ).collect()
        return metrics["shuffled_bytes"]

    assert measure_shuffle_bytes(jitter=0.01) < 1.05 * measure_shuffle_bytes(jitter=0)


def test_prompts_include_context_and_advice_has_three_bullet_points(spark, awkward_dir):
    advice_df = farm_advice(spark, awkward_dir).dropna(subset="label")
    context_df = advice_context(spark, awkward_dir)
    assert_same_rows(
        advice_df.select("request_id", "label"),
        context_df.select("request_id", "label"),
    )
    for row in advice_df.join(context_df, ["request_id", "label"]).collect():
        assert row.prompt.endswith(row.context)
        assert [line[:2] for line in row.advice.splitlines()] == ["- "] * 3


def test_plot_advice_uses_latest_valid_weather_for_grid_cell(spark, tmp_path):
    later = NOON + timedelta(hours=1)
    data_dir = write_inputs(
        tmp_path,
        farm_readings=[reading(1), reading(2, label="okra", lat=None)],
        weather_replies=[
            make_reply(1),
            make_reply(2, '{"main":{"temp":33}}'),
            make_reply(3, "", requested_at=later),
        ],
    )
    body = json.dumps({"choices": [{"message": {"content": "- water"}}]})
    model = HostedModel(
        URL, "some-model", client=HttpClient(send=lambda request, timeout: (200, body))
    )
    advice_df = hosted_model_advice(spark, data_dir, model)
    assert collect_sorted(advice_df, "label", "live_temp", "advice") == [
        ("okra", None, "- water"),
        ("rice", 33.0, "- water"),
    ]


def test_invalid_model_response_fails_only_its_own_row(spark, tmp_path):
    responses = {
        "barley": (200, "<html>"),
        "maize": (200, '{"choices": []}'),
        "okra": (400, None),
        "rice": (200, '{"choices": [{"message": {"content": "- water"}}]}'),
    }

    def send(request, timeout):
        return next(
            response
            for crop, response in responses.items()
            if f"Crop: {crop}".encode() in request.data
        )

    readings = [reading(i, label=crop) for i, crop in enumerate(responses)]
    data_dir = write_inputs(tmp_path, farm_readings=readings)
    advice_df = hosted_model_advice(
        spark, data_dir, HostedModel(URL, "some-model", client=HttpClient(send=send))
    )
    assert collect_sorted(advice_df, "label", "model", "advice_status", "advice") == [
        ("barley", "some-model", "Unreadable Answer", None),
        ("maize", "some-model", "Unreadable Answer", None),
        ("okra", "some-model", "Prompt Refused", None),
        ("rice", "some-model", "ok", "- water"),
    ]
    assert set(
        collect_sorted(hosted_model_advice(spark, data_dir), "model", "advice_status")
    ) == {("rule_of_thumb", "ok")}


def test_live_weather_fetch_requires_api_key(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, farms=[("A", None, 20.0, 78.0, None), ("B", None, None, None, None)]
    )
    service = WeatherService(
        URL, "made-up", client=HttpClient(send=lambda *_: (200, '{"main":{"temp":31}}'))
    )
    for service_args, expected in [
        ((), ("Key Missing", None)),
        ((service,), ("ok", 31.0)),
    ]:
        weather_df = live_weather_fetch(spark, data_dir, *service_args)
        assert collect_sorted(weather_df, "farm_id", "status", "temp") == [
            ("A", *expected),
            ("B", "No Position", None),
        ]


def test_parse_replies_tolerates_unexpected_fields_and_rejects_spoofed_end_markers(
    spark,
):
    error_result = ("Connection Error", None, None)
    cases = {
        '{"main":{"temp":21,"x":1,"x":2}}': ("ok", 21.0, None),
        '{"main":{"temp":21},"weather":[{"id":1,"id":2,"description":"a"}]}': (
            "ok",
            21.0,
            "a",
        ),
        '{"weather":[5,{"description":"a"}],"main":{"humidity":{"a":1,"a":2},"temp":1e1}}': (
            "ok",
            10.0,
            None,
        ),
        '{"main":{"temp":"21"},"weather":[{"description":"21"}]}': ("ok", None, "21"),
        '{"main":[{"temp":21}],"weather":[{"description":["a"]}]}': ("ok", None, None),
        '{"main":{"temp":[21]},"weather":{"description":"a"},"end_of_document":{}}': (
            "ok",
            None,
            None,
        ),
        '{"main":{"temp":5}}],"x":[1': error_result,
        '{"main":{"temp":5}}],"closed":true} junk': error_result,
        '{"main":{"temp":5}},{"end_of_document":"0"}]': error_result,
        "null": error_result,
    }
    parsed_df = parse_replies(
        create_df(
            spark, "weather_replies", [make_reply(*case) for case in enumerate(cases)]
        )
    )
    assert [
        row[1:]
        for row in collect_sorted(
            parsed_df, "reply_id", "status", "temp", "description"
        )
    ] == list(cases.values())


def test_single_farm_advice_uses_current_status_and_logged_weather(spark, tmp_path):
    readings = [
        reading(1),
        reading(2, ph=5.25),
        reading(3, label=None, lat=999.0),
        reading(4, farm_id="FARM_2"),
    ]
    replies = [make_reply(1), make_reply(2, "{}"), make_reply(3, lat=999.0)]
    data_dir = write_inputs(tmp_path, farm_readings=readings, weather_replies=replies)
    unlabelled, rice = collect_sorted(single_farm_advice(spark, data_dir, "FARM_1"))
    assert (
        unlabelled[:8] == ("FARM_1", None, "North", 25.0, 6.5, None, None, None)
        and unlabelled[9].count("- ") == 3
    )
    assert rice[:8] == ("FARM_1", "rice", "North", 25.0, 5.25, 21.5, 60.0, None)
    assert "- Soil pH: 5.25" in rice[8] and "Spread lime" in rice[9]
    assert single_farm_advice(spark, data_dir, "farm_1").isEmpty()


def test_advise_farm_uses_live_weather(spark):
    readings_df = create_df(
        spark, "farm_readings", [reading(1), reading(2, farm_id="FARM_2")]
    ).drop("reading_id")
    service = WeatherService(
        URL,
        "made-up",
        client=HttpClient(send=lambda *_: (200, '{"main":{"temp":31.50}}')),
    )
    (row,) = advise_farm(readings_df, "FARM_1", service, rule_of_thumb).collect()
    assert "- Current Temp: 31.50°C" in row.prompt
    assert "6.5°C warmer" in row.advice


@pytest.mark.parametrize(
    ("ph", "now", "words"),
    [
        ("4.9", "30", ["lime", "Water more"]),
        ("8.0", "-1e1", ["sulphur", "Water less"]),
        ("6.5", "N/A", ["Leave", "look"]),
    ],
)
def test_rule_of_thumb_advice_depends_on_ph_and_temperature(ph, now, words):
    advice = rule_of_thumb(f"- Temp: 25.0°C\n- Soil pH: {ph}\n- Current Temp: {now}°C")
    assert all(word in advice for word in words)
