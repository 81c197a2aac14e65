"""A one-scan-at-a-time model of the circulation desk, used as a test oracle."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

_EDGE = re.compile(r"^\s+|\s+$")


def trim(s):
    return None if s is None else _EDGE.sub("", s)


def blank(s):
    return s is None or trim(s) == ""


def unique_index(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], []).append(r)
    return {k: v[0] for k, v in seen.items() if len(v) == 1}


def serial_replay(scans, students, copies, loans, limit=3, loan_days=14, per_day=Decimal("20.00")):
    by_seq = {}
    for s in scans:
        by_seq.setdefault(s["seq"], s)
    ordered = sorted(by_seq.values(), key=lambda s: (s["ts"], s["seq"]))
    studs = unique_index(students, "university_id")
    cps = unique_index(copies, "qr_code_id")
    status = {c["copy_id"]: c["copy_status"] for c in copies}
    holders = {}
    held = {}
    for l in loans:
        if l["returned_at"] is None and l["transaction_status"] in ("ISSUED", "OVERDUE"):
            holders.setdefault(l["copy_id"], []).append(
                (l["student_id"], l["issued_at"], l["transaction_id"], l["due_at"])
            )
            held[l["student_id"]] = held.get(l["student_id"], 0) + 1
    out = {}
    for s in ordered:
        action, uid_raw, qr_raw = s["action"], s["university_id"], s["qr_code_id"]
        invalid = blank(uid_raw) or blank(qr_raw) or len(qr_raw) > 100
        if action == "ISSUE" and not blank(uid_raw) and not (4 <= len(uid_raw) <= 30):
            invalid = True
        res = dict(status_code=None, success=False, transaction_id=None, fine=None)
        if invalid:
            res["status_code"] = "INVALID_REQUEST"
            out[s["seq"]] = res
            continue
        st = studs.get(trim(uid_raw))
        cp = cps.get(trim(qr_raw))
        if st is None:
            res["status_code"] = "STUDENT_NOT_FOUND"
        elif action == "ISSUE":
            if not st["is_active"]:
                res["status_code"] = "STUDENT_INACTIVE"
            elif held.get(st["student_id"], 0) >= limit:
                res["status_code"] = "BORROW_LIMIT_REACHED"
            elif cp is None:
                res["status_code"] = "QR_CODE_NOT_FOUND"
            elif status[cp["copy_id"]] != "AVAILABLE":
                res["status_code"] = "COPY_NOT_AVAILABLE"
            else:
                tid = ("new", s["seq"])
                holders.setdefault(cp["copy_id"], []).append(
                    (st["student_id"], s["ts"], tid, s["ts"] + dt.timedelta(days=loan_days))
                )
                held[st["student_id"]] = held.get(st["student_id"], 0) + 1
                status[cp["copy_id"]] = "ISSUED"
                res.update(status_code="ISSUED", success=True, transaction_id=tid)
        else:
            if cp is None:
                res["status_code"] = "QR_CODE_NOT_FOUND"
            else:
                mine = [h for h in holders.get(cp["copy_id"], []) if h[0] == st["student_id"]]
                if not mine:
                    res["status_code"] = "NO_ACTIVE_ISSUE"
                else:
                    loan = max(mine, key=lambda h: (h[1], h[2] if isinstance(h[2], str) else ""))
                    holders[cp["copy_id"]].remove(loan)
                    held[st["student_id"]] -= 1
                    status[cp["copy_id"]] = "AVAILABLE"
                    late = (s["ts"] - loan[3]) / dt.timedelta(microseconds=1)
                    days = max(0, math.ceil(late / 86_400_000_000)) if late > 0 else 0
                    res.update(status_code="RETURNED", success=True, transaction_id=loan[2], fine=per_day * days)
        if action == "RETURN" and res["fine"] is None:
            res["fine"] = Decimal("0.00")
        out[s["seq"]] = res
    return out
