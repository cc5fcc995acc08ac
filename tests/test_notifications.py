"""Tests for object key and webhook body parsing. Bodies are synthetic; many are malformed on purpose."""

import json
import random
from urllib.parse import unquote_plus

from tests import by_hand
from tests.builders import START, create_df, make_notification
from tests.comparing import sort_rows, rows
from tillhouse.functions.objects import form_decode, origin
from tillhouse.operators.notifications import arrival_events
from tillhouse.schemas import NOTIFICATIONS


def apply_to_keys(spark, column_fn, keys) -> dict:
    keys_df = create_df(spark, "key string", [{"key": key} for key in keys])
    return dict(rows(keys_df.select("key", column_fn("key"))))


def test_origin_is_second_token_of_file_name(spark):
    expected = {
        "VENDAS_N1_20250801_001.csv": "N1",
        "a_b/c_d/VENDAS_n1.csv": "n1.csv",
        "_VENDAS_N1_1.csv": "VENDAS",
        "VENDAS__1.csv": "",
        "x_": "",
        "a_b/plain.csv": "DESCONHECIDA",
        "a_b/": "DESCONHECIDA",
        "": "DESCONHECIDA",
    }
    assert apply_to_keys(spark, origin, expected) == expected


def test_form_decode_matches_unquote_plus(spark):
    rng = random.Random(1)
    tokens = "% % + - a 5 é 😀 %25 %2B %2f".split()
    tokens += "%C3 %A9 %e2 %82 %ED %A0 %F0 %9F %F4 %90 %C0 %FF %00".split()
    keys = {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(8000)}
    assert apply_to_keys(spark, form_decode, keys) == {
        key: unquote_plus(key) for key in keys
    }


def test_body_parsing_matches_python_json_module(spark):
    valid = {
        "s3": {
            "bucket": {"name": "b"},
            "object": {"key": "a+%C3%A9%2F100%", "eTag": "t"},
        }
    }
    edge_cases = [
        *(
            None,
            5,
            "text",
            [],
            [valid],
            {},
            {"s3": None},
            {"s3": "x"},
            {"s3": [valid["s3"]]},
        ),
        json.dumps(valid),
        {"s3": {"bucket": "b", "object": {"key": "k"}}},
        {"s3": {"bucket": {"name": ""}, "object": {"key": "k"}}},
        {"s3": {"bucket": {"name": "b"}, "object": {"key": ""}}},
        {"s3": {"bucket": {"name": " "}, "object": {"key": " ", "etag": "other case"}}},
    ]
    payload = json.dumps({"Records": [valid, valid], "after": {"a": [1]}}, indent=1)
    bodies = [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            "not json",
            "{}",
            '{"Records": null}',
            '{"Records": "x"}',
        ),
        *(
            json.dumps({"Records": valid}),
            json.dumps({"records": [valid]}),
            f"[{payload}]",
        ),
        *(
            payload.replace('"', "'"),
            f"\n {payload}\r\n",
            f'{{"a": 1, "a": 2, {payload[1:]}',
        ),
        *(
            payload + suffix
            for suffix in (" x", "]", "}", "]}", ",", f",{payload}", payload)
        ),
        *(
            payload + suffix
            for suffix in ('],"x":[1', '],"whole":true} junk', '],"seal":""} junk')
        ),
        *(f'{payload}],"seal":[', f'{{}}],"bodies":[{payload}'),
        *(payload[:length] for length in range(len(payload) + 1)),
        *(json.dumps({"Records": [record, valid]}) for record in edge_cases),
    ]
    notifications = [
        {"notification_id": n, "received_at": START, "body": b}
        for n, b in enumerate(bodies)
    ]
    events_df = arrival_events(create_df(spark, NOTIFICATIONS, notifications))
    expected = [
        (n, *event)
        for n, body in enumerate(bodies)
        for event in by_hand.reference_events(body)
    ]
    columns = (
        "notification_id",
        "record_index",
        "bucket_name",
        "object_key",
        "object_id",
    )
    assert rows(events_df, *columns) == sort_rows(expected)


def test_deduplicates_repeated_notifications_but_keeps_distinct_ids(spark):
    notifications = [make_notification(n, 0, "in box/V_N1_1.csv") for n in (1, 1, 2)]
    events_df = arrival_events(create_df(spark, NOTIFICATIONS, notifications))
    assert rows(events_df, "notification_id", "event", "resource_id", "origem") == [
        (n, "vendas.arquivo.recebido", "minio.object.landing/in box/V_N1_1.csv", "N1")
        for n in (1, 2)
    ]
