import pytest

from circulo.operators.requests import validate_requests
from circulo.sources.tables import read_tables
from tests.serial_model import blank


def rows(df):
    return [r.asDict() for r in df.collect()]


def email_ok(e):
    return e.count("@") == 1 and not e.startswith("@") and not e.endswith("@")


def expected_rules(scans, api):
    out = set()
    seen = set()
    for r in scans:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        uid, qr = r["university_id"], r["qr_code_id"]
        if blank(uid):
            out.add(("scans", r["seq"], "required:university_id"))
        elif r["action"] == "ISSUE" and not 4 <= len(uid) <= 30:
            out.add(("scans", r["seq"], "length:university_id"))
        if blank(qr):
            out.add(("scans", r["seq"], "required:qr_code_id"))
        elif len(qr) > 100:
            out.add(("scans", r["seq"], "length:qr_code_id"))
    seen = set()
    for r in api:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        kind, seq = r["kind"], r["seq"]

        def req(field):
            v = r[field]
            missing = v is None if field in ("password_ok", "semester") else blank(v)
            if missing:
                out.add(("api_requests", seq, f"required:{field}"))
            return not missing

        if kind == "LOGIN":
            req("university_id")
            req("password_ok")
        elif kind == "REGISTER":
            if req("university_id") and not 4 <= len(r["university_id"]) <= 30:
                out.add(("api_requests", seq, "length:university_id"))
            if req("full_name") and len(r["full_name"]) > 150:
                out.add(("api_requests", seq, "length:full_name"))
            if req("email") and not email_ok(r["email"]):
                out.add(("api_requests", seq, "format:email"))
            req("password_hash")
            req("department_code")
            if req("semester") and not 1 <= r["semester"] <= 8:
                out.add(("api_requests", seq, "range:semester"))
        elif kind == "PAY_FINE":
            req("user_name")
            req("fine_id")
        elif kind == "ROLE_UPDATE":
            req("user_name")
            req("university_id")
            req("new_role")
    return out


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_field_rules_match_a_plain_model(spark, request, which):
    path = request.getfixturevalue(which)
    t = read_tables(spark, path)
    got = {(r["source"], r["seq"], r["rule"]) for r in validate_requests(t).collect()}
    assert got == expected_rules(rows(t.scans), rows(t.api_requests))
    assert got
