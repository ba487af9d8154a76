"""Tests for payload decoding. All malformed payloads are synthetic test data."""

import pytest

from tests.building import (
    MALFORMED_PAYLOADS,
    PAYLOADS_WITHOUT_SALES,
    message,
    payload,
    topic,
)
from tests.comparing import assert_same_rows, collect_rows
from tillstream.operators.messages import (
    SALE_FIELDS,
    SALE_ORDER_COLUMNS,
    decode,
    sales,
    with_rejection_reason,
)
from tillstream.operators.misfits import recover_mistyped_sales
from tillstream.schemas import PAYLOAD_SCHEMA
from tillstream.sources.tables import MESSAGES


def decode_sales(spark, value, *fields):
    return sales(topic(spark, message(value))).select(*fields).collect()


def test_full_schema_is_decoded_and_flattens_to_29_fields(spark):
    assert decode(topic(spark)).schema["payload"].dataType == PAYLOAD_SCHEMA
    assert len(SALE_FIELDS) == 29


def test_only_well_formed_json_objects_are_decoded(spark):
    decoded_df = decode(
        topic(spark, *map(message, MALFORMED_PAYLOADS + PAYLOADS_WITHOUT_SALES))
    ).orderBy("msg_offset")
    is_parsed = [row.payload is not None for row in decoded_df.collect()]
    assert is_parsed == [False] * len(MALFORMED_PAYLOADS) + [True] * len(
        PAYLOADS_WITHOUT_SALES
    )


def test_malformed_and_empty_messages_produce_no_sales(spark):
    assert (
        sales(
            topic(spark, *map(message, MALFORMED_PAYLOADS + PAYLOADS_WITHOUT_SALES))
        ).collect()
        == []
    )


def test_explodes_each_item_into_a_sale_with_message_fields(spark):
    value = (
        b'{"results":[{"user":null},null,{"user":{"gender":"f"}}],"nationality":"IE"}'
    )
    assert decode_sales(spark, value, "user_pos", "gender", "nationality") == [
        (0, None, "IE"),
        (1, None, "IE"),
        (2, "f", "IE"),
    ]


@pytest.mark.parametrize(
    "misfit", ["12345", "K1A 0B1", "", 2**31, 1.0, True, [1], {"city": "B"}]
)
def test_mistyped_field_is_null_and_sibling_fields_are_preserved(spark, misfit):
    value = payload(
        {"location": {"zip": misfit, "city": "A"}, "dob": misfit, "cell": "1"}
    )
    assert decode_sales(spark, value, "zip", "dob", "city", "cell") == [
        (None, None, "A", "1")
    ]


@pytest.mark.parametrize(
    ("sent", "read"),
    [(8, 8.0), (-1.005, -1.005), ("5.5", None), ("NaN", None), ("Infinity", None)],
)
def test_amount_must_be_an_unquoted_number(spark, sent, read):
    assert decode_sales(
        spark, payload("ann", amount=sent), "tran_amount", "username"
    ) == [(read, "ann")]


def test_mistyped_struct_nulls_all_nested_fields(spark):
    value = payload({"name": "ann lee", "gender": "f"}, tran_detail="pending")
    assert decode_sales(spark, value, "first", "product_id", "gender") == [
        (None, None, "f")
    ]


def test_number_in_string_field_is_coerced_to_string(spark):
    assert decode_sales(
        spark, payload("a", nationality=7, version=2.0), "nationality", "version"
    ) == [("7", "2.0")]


def test_field_names_are_case_sensitive_and_unknown_fields_are_ignored(spark):
    value = payload({"pps": "lower", "PPS": "upper", "Email": "x"}, _suspect_text="x")
    assert decode_sales(spark, value, "pps", "email") == [("upper", None)]


def test_handles_escapes_whitespace_and_invalid_utf8(spark):
    value = b'\n {"seed": "\\u00e9\\n", "results" : [ {"user":{"dob":"x","email":"a\xffb"}} ] }\n'
    assert decode_sales(spark, value, "seed", "email") == [("é\n", "a�b")]


@pytest.mark.parametrize(
    "fields", [[], ["zip"], ["tran_amount"], ["pps", "last", "version"]]
)
def test_schema_pruning_preserves_values(spark, awkward_dir, fields):
    messages_df = MESSAGES.read(spark, awkward_dir)
    assert_same_rows(
        sales(messages_df, fields),
        collect_rows(sales(messages_df).select(*SALE_ORDER_COLUMNS, *fields)),
    )


def test_rejection_reason_is_first_failed_validation(spark):
    registered_user = {"registered": 0}
    cases = [
        (None, "empty"),
        (b"\r\n", "empty"),
        (b"\x0c", "unreadable"),
        (payload(cards=None), "no_sales"),
        (payload(registered_user, None, cards=[]), "no_user"),
        (payload(registered_user, cards=[], amount=None), "no_cards"),
        (payload({}, amount="1"), "no_amount"),
        (payload(registered_user, {}), "no_date"),
        (payload(registered_user, cards=[None], amount=0, nationality=None), None),
    ]
    validated_df = with_rejection_reason(
        topic(spark, *(message(value) for value, _ in cases))
    )
    reasons = [row.reason for row in validated_df.orderBy("msg_offset").collect()]
    assert reasons == [reason for _, reason in cases]


def test_recovers_mistyped_fields_only_for_affected_sales(spark):
    valid_user = {"location": {"zip": 1}, "registered": 5, "dob": 0}
    mistyped_user = {
        "location": {"zip": "K1A 0B1"},
        "registered": 1704067200000,
        "dob": "unknown",
    }
    messages_df = topic(
        spark,
        message(payload(valid_user, mistyped_user, None)),
        message(payload(valid_user, cards="Debit", amount="5.50")),
        message(payload({"location": {"zip": "none"}}, cards={"a": 1}, amount="NaN")),
    )
    assert sorted(row[1:] for row in recover_mistyped_sales(messages_df).collect()) == [
        (0, 1, "K1A 0B1", 1704067200, None, ["Credit"], 10.0, "zip,registered"),
        (1, 0, "1", 5, 0, ["Debit"], 5.5, "tran_card_type,tran_amount"),
    ]


def test_infers_date_format_from_value_and_skips_unrecoverable_fields(spark):
    messages_df = topic(
        spark,
        message(payload({"dob": 63072000000, "registered": "20150304"})),
        message(payload({"dob": -63072000000, "registered": "12345678"})),
        message(
            payload(
                {"dob": "20150230", "registered": 10**20}, cards=False, amount="1e999"
            )
        ),
    )
    recovered_df = recover_mistyped_sales(messages_df).select(
        "msg_offset", "dob", "registered"
    )
    assert sorted(recovered_df.collect()) == [
        (0, 63072000, 1425427200),
        (1, -63072000, 12345678),
    ]
