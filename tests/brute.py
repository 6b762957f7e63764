"""Plain-Python twins of order-dependent jobs, used as brute-force checks."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq

from tradepost.sources.tables import table_path


def table(root: str, name: str) -> pd.DataFrame:
    return pq.read_table(table_path(root, name)).to_pandas()


def dedup_log(root: str) -> pd.DataFrame:
    log = table(root, "market_commands")
    log = log.sort_values(["cmd_id", "received_at"], kind="stable").drop_duplicates("cmd_id", keep="first")
    return log.sort_values(["received_at", "cmd_id"], kind="stable")


def body(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def luhn13(s) -> bool:
    if s is None or not re.fullmatch(r"[0-9]{13}", s):
        return False
    total = 0
    for i, ch in enumerate(s):
        d = int(ch)
        if i % 2 == 1:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return total % 10 == 0


def clean(text):
    if text is None:
        return None, False
    t = re.sub(r"\A[ \t\n\r\x00\x0b]+|[ \t\n\r\x00\x0b]+\Z", "", text)
    s2 = re.sub(r"<(?:[^\W\d_]|[/!?])[^>]*(?:>|\Z)", "", t)
    esc = s2.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;").replace("'", "&#039;")
    return esc, s2 != t


def withdrawals(root: str) -> dict:
    log = dedup_log(root)
    shops = table(root, "shops").sort_values("id").drop_duplicates("user_id")
    bal = {r.user_id: Decimal(r.wallet_balance) for r in shops.itertuples()}
    out = {}
    for r in log[log.verb == "withdraw"].itertuples():
        b = body(r.body) or {}
        raw = b.get("amount")
        try:
            amount = Decimal(str(raw)).quantize(Decimal("0.01"), ROUND_HALF_UP) if raw is not None and not isinstance(raw, bool) else Decimal(0)
        except Exception:
            amount = Decimal(0)
        if pd.isna(r.actor_id) or r.actor_role != "seller":
            out[r.cmd_id] = ("forbidden", None)
        elif amount <= 0:
            out[r.cmd_id] = ("invalid_amount", None)
        elif r.actor_id not in bal:
            out[r.cmd_id] = ("no_wallet", None)
        elif amount > bal[r.actor_id]:
            out[r.cmd_id] = ("insufficient_balance", None)
        else:
            bal[r.actor_id] -= amount
            out[r.cmd_id] = (None, bal[r.actor_id])
    return out


def place_orders(root: str) -> dict:
    log = dedup_log(root)
    listings = table(root, "listings").set_index("id")
    member_ids = set(table(root, "members").id)
    status = listings.status.to_dict()
    out = {}
    for r in log[log.verb == "place"].itertuples():
        b = body(r.body) or {}
        lid = r.target_id
        if pd.isna(r.actor_id):
            out[r.cmd_id] = "unauthenticated"
        elif b.get("delivery_option") not in ("courier", "pickup"):
            out[r.cmd_id] = "invalid"
        elif pd.isna(lid) or lid not in status or status[lid] != "active" or \
                listings.at[lid, "seller_id"] not in member_ids:
            out[r.cmd_id] = "unavailable"
        elif r.actor_id == listings.at[lid, "seller_id"]:
            out[r.cmd_id] = "own_listing"
        else:
            out[r.cmd_id] = None
            status[lid] = "sold"
    return out


def save_counts(root: str) -> dict:
    log = dedup_log(root)
    listings = table(root, "listings").set_index("id")
    saves = listings.saves.to_dict()
    saved = {}
    out = {}
    t = log[(log.verb == "save") & log.actor_id.notna() & log.target_id.isin(listings.index)]
    for r in t.itertuples():
        key = (r.actor_id, r.target_id)
        saved[key] = not saved.get(key, False)
        adds, removes, c = out.get(r.target_id, (0, 0, saves[r.target_id]))
        if saved[key]:
            out[r.target_id] = (adds + 1, removes, c + 1)
        else:
            out[r.target_id] = (adds, removes + 1, max(0, c - 1))
    return out


def kyc(root: str) -> dict:
    log = dedup_log(root)
    checks = table(root, "identity_checks")
    main = checks.sort_values("id").drop_duplicates("user_id")
    status = {r.user_id: r.status for r in main.itertuples()}
    main_id = {r.user_id: r.id for r in main.itertuples()}
    check_user = {r.id: r.user_id for r in checks.itertuples()}
    out = {}
    for r in log[log.verb.isin(["kyc_submit", "kyc_approve", "kyc_reject"])].itertuples():
        b = body(r.body) or {}
        if r.verb == "kyc_submit":
            fields = [b.get(k) for k in ("sa_id_number", "date_of_birth", "id_front_path", "selfie_path")]
            if pd.isna(r.actor_id) or r.actor_role != "seller":
                out[r.cmd_id] = "forbidden"
            elif any(v is None or v == "" for v in fields):
                out[r.cmd_id] = "invalid"
            elif not luhn13(str(b["sa_id_number"])):
                out[r.cmd_id] = "bad_id_number"
            elif status.get(r.actor_id) in ("pending", "approved"):
                out[r.cmd_id] = "exists"
            else:
                out[r.cmd_id] = None
                status[r.actor_id] = "pending"
        else:
            if pd.isna(r.actor_id) or r.actor_role != "admin":
                out[r.cmd_id] = "forbidden"
            elif pd.isna(r.target_id) or r.target_id not in check_user:
                out[r.cmd_id] = "not_found"
            else:
                out[r.cmd_id] = None
                user = check_user[r.target_id]
                if main_id.get(user) == r.target_id:
                    status[user] = "approved" if r.verb == "kyc_approve" else "rejected"
    return out


def kyc_history(root: str) -> set:
    """(user, number, request, decision, decided at, decided by, reason) by replaying both request logs."""
    logs = pd.concat([table(root, "market_commands"), table(root, "followup_commands")])
    for name in ("cmd_id", "actor_id", "target_id", "target_cmd"):
        logs[name] = logs[name].astype("Int64")
    logs = logs[logs.verb.isin(["kyc_submit", "kyc_approve", "kyc_reject"])]
    logs = logs.sort_values(["cmd_id", "received_at"], kind="stable").drop_duplicates("cmd_id")
    rows, of_user, current, made = [], {}, {}, {}

    def some(v):
        if isinstance(v, pd.Timestamp) and not pd.isna(v):
            return v.to_pydatetime().replace(tzinfo=None)
        return None if pd.isna(v) else v

    for c in table(root, "identity_checks").sort_values("id").itertuples():
        mine = of_user.setdefault(c.user_id, [])
        rows.append([c.user_id, len(mine) + 1, None, c.status, some(c.reviewed_at), some(c.reviewed_by),
                     some(c.rejection_reason)])
        mine.append(c.id)
        current[c.id] = rows[-1]
    count = {user: len(ids) for user, ids in of_user.items()}
    for r in logs.sort_values(["received_at", "cmd_id"]).itertuples():
        b = body(r.body) or {}
        if pd.isna(r.actor_id):
            continue
        if r.verb == "kyc_submit":
            fields = [b.get(k) for k in ("sa_id_number", "date_of_birth", "id_front_path", "selfie_path")]
            if r.actor_role != "seller" or any(v in (None, "") for v in fields) or not luhn13(str(fields[0])):
                continue
            check = of_user.get(r.actor_id, [("new", r.actor_id)])[0]
            if check in current and current[check][3] in ("pending", "approved"):
                continue
            if check not in current:
                made[r.cmd_id] = check
            count[r.actor_id] = count.get(r.actor_id, 0) + 1
            rows.append([r.actor_id, count[r.actor_id], r.cmd_id, "pending", None, None, None])
            current[check] = rows[-1]
        elif r.actor_role == "admin":
            check = made.get(r.target_cmd) if pd.isna(r.target_id) else r.target_id
            if check in current:
                reason = None if r.verb == "kyc_approve" else b.get("reason")
                if r.verb == "kyc_reject" and reason is None:
                    reason = "Documents unclear or incomplete"
                current[check][3:] = ["approved" if r.verb == "kyc_approve" else "rejected", some(r.received_at),
                                      r.actor_id, reason]
    return {tuple(r) for r in rows}
