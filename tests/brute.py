"""Brute-force reference implementations of the daily loads, in plain Python.

Each function folds the deliveries one day at a time into a dict, exactly as a
daily MERGE would, so the Spark replays can be checked against it row by row.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd

NA = "N/A"
NUM = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def num(text):
    text = none(text)
    if text is None:
        return None
    t = str(text).strip(" ")
    return float(t) if NUM.match(t) else None


def trunc(text, lo=-(2 ** 31), hi=2 ** 31 - 1):
    x = num(text)
    if x is None or math.isinf(x):
        return None
    v = math.trunc(x)
    return v if lo <= v <= hi else None


def f32(x):
    return None if x is None else float(np.float32(x))


def fill(v):
    v = none(v)
    return NA if v is None else v


def greatest(rows):
    """The greatest tuple, comparing position by position with None lowest."""
    key = lambda r: tuple((0,) if v is None else (1, v) for v in r)
    return max(rows, key=key)


def rows_by_day(df: pd.DataFrame):
    df = df.copy()
    df["delivered_on"] = pd.to_datetime(df["delivered_on"]).dt.date
    for day in sorted(df["delivered_on"].unique()):
        yield day, [tuple(none(v) for v in r) for r in
                    df[df["delivered_on"] == day].drop(columns=["delivered_on"]).itertuples(
                        index=False, name=None)]


def scd1_fold(days, key_of, attrs_of, literal=False, nullable=None):
    state = {}
    for day, rows in days:
        per_key = defaultdict(list)
        for r in rows:
            per_key[key_of(r)].append(attrs_of(r))
        for k, cands in per_key.items():
            a = greatest(cands)
            if k not in state:
                state[k] = (a, day)
                continue
            s = state[k][0]
            if literal:
                changed = any(x is not None and y is not None and x != y for x, y in zip(s, a))
            else:
                changed = s != a
            if changed:
                state[k] = (a, day)
    return state


# ----------------------------------------------------------------- companies

SENT = {4: ["0"], 5: ["0"], 6: ["0"], 7: ["0"], 8: ["0", "-", "."]}


def clean_company(r):
    # r: company_id, name, description, company_size, state, country, city, zip_code, address, url
    vals = [fill(v) for v in r[1:]]
    size = trunc(none(r[3]))
    out = [vals[0], vals[1], size]
    for i, v in enumerate(vals[3:], start=4):
        out.append(NA if v in SENT.get(i, []) else v)
    return out


def load_companies(feed: pd.DataFrame, literal=False):
    st = scd1_fold(rows_by_day(feed), lambda r: r[0], lambda r: tuple(clean_company(r)),
                   literal=literal)
    return {(k,) + a + (d,) for k, (a, d) in st.items()}


def load_job_benefits(feed: pd.DataFrame, literal=False):
    state = {}
    for day, rows in rows_by_day(feed):
        per = defaultdict(list)
        for job, inferred, typ in rows:
            per[(job, fill(typ))].append((fill(inferred),))
        for k, c in per.items():
            a = greatest(c)
            if k not in state:
                state[k] = (a, day)
            elif state[k][0] != a:
                state[k] = (state[k][0], day) if literal else (a, day)
    return {(k[0], a[0], k[1], d) for k, (a, d) in state.items()}


def load_pairs(feed: pd.DataFrame):
    state = {}
    for day, rows in rows_by_day(feed):
        for a, b in rows:
            state.setdefault((a, fill(b)), day)
    return {k + (d,) for k, d in state.items()}


def load_employee_counts(feed: pd.DataFrame):
    import datetime as dt
    state = {}
    for day, rows in rows_by_day(feed):
        per = defaultdict(list)
        for cid, emp, fol, t in rows:
            per[(cid, fill(t))].append((trunc(emp), trunc(fol)))
        for k, c in per.items():
            if k in state:
                continue
            e, f = greatest(c)
            secs = trunc(k[1], -(2 ** 63), 2 ** 63 - 1)
            ts = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)) if secs is not None else None
            state[k] = (e, f, ts, ts.date() if ts else None, day)
    return {(k[0], v[0], v[1], k[1], v[2], v[3], v[4]) for k, v in state.items()}


def clean_salary(r):
    sid, job, mx, md, mn, period, cur, comp = r
    mx, md, mn, period, cur, comp = (fill(v) for v in (mx, md, mn, period, cur, comp))
    if md == NA and mx != NA and mn != NA:
        a, b = num(mx), num(mn)
        med = (a + b) / 2 if a is not None and b is not None else None
    else:
        med = num(md)
    return (f32(num(mx)), f32(med), f32(num(mn)), period, cur, comp)


def load_job_salaries(feed: pd.DataFrame):
    st = scd1_fold(rows_by_day(feed), lambda r: (r[0], r[1]), clean_salary)
    return {k + a + (d,) for k, (a, d) in st.items()}


POSTING_KEEP = ["job_id", "title", "company_id", "location", "applies", "original_listed_time",
                "remote_allowed", "views", "job_posting_url", "application_url",
                "application_type", "expiry", "closed_time", "formatted_experience_level",
                "listed_time", "posting_domain", "sponsored", "formatted_work_type", "scraped"]


def load_job_postings(feed: pd.DataFrame):
    cols = list(feed.columns)
    idx = {c: cols.index(c) for c in cols}
    state = {}
    for day, rows in rows_by_day(feed):
        per = defaultdict(list)
        for r in rows:
            g = lambda c: r[idx[c]]
            cnt = lambda c: 0 if g(c) is None else trunc(g(c))
            out = []
            for c in POSTING_KEEP[1:]:
                if c == "company_id":
                    out.append(0 if g(c) is None else int(g(c)))
                elif c in ("applies", "views"):
                    out.append(cnt(c))
                elif c == "remote_allowed":
                    out.append("0" if g(c) is None else g(c))
                elif c == "formatted_experience_level":
                    out.append(NA if g(c) is None else g(c))
                else:
                    out.append(g(c))
            key = (g("job_id"), g("formatted_work_type"))
            per[key].append(tuple(v for c, v in zip(POSTING_KEEP[1:], out)
                                  if c != "formatted_work_type"))
        for k, c in per.items():
            state[k] = (greatest(c), day)
    return {(k[0],) + a[:16] + (k[1],) + a[16:] + (d,) for k, (a, d) in state.items()}


def load_job_industries(feed: pd.DataFrame, lookup_ids: set):
    state, rejects = {}, []
    for day, rows in rows_by_day(feed):
        for job, ind in rows:
            if ind is None or ind not in lookup_ids:
                rejects.append((job, ind, day, "invalid industry ids"))
            else:
                state.setdefault((job, ind), day)
    return {k + (d,) for k, d in state.items()}, rejects


def fact_literal(business: set, days):
    """Fold the compatibility-mode headcount fact, refreshing on each of ``days``, the delivery days.

    ``business`` holds load_employee_counts rows: (company_id, employee_count,
    follower_count, time_recorded, date_time_recorded, date_recorded, ingest_date).
    """
    facts = []
    for day in sorted(days):
        visible = [r for r in business if r[6] <= day]
        maxima = defaultdict(lambda: [None, None])
        for r in visible:
            m = maxima[r[0]]
            if r[1] is not None and (m[0] is None or r[1] > m[0]):
                m[0] = r[1]
            if r[2] is not None and (m[1] is None or r[2] > m[1]):
                m[1] = r[2]
        stored_keys = {(f[3], f[0], f[1]) for f in facts if f[1] is not None}
        stored_fol = {f[2] for f in facts if f[2] is not None}
        new = []
        for r in visible:
            if r[1] is not None and (r[3], r[0], r[1]) in stored_keys:
                continue
            if r[2] is not None and r[2] in stored_fol:
                continue
            m = maxima[r[0]]
            new.append((r[0], r[1], r[2], r[3], r[4], r[5], m[0], m[1], r[6]))
        facts.extend(new)
    return facts
