"""A plain sequential replay of landed pages, one run and one fetch at a time.

It follows the collector's rules literally with Python dicts, so the Spark
replay can be checked against it on small inputs.
"""

import json
import re
from collections import defaultdict
from datetime import datetime

CAPS = {"repository": 1, "contributors": 5, "commits": 3, "pulls": 3, "issues": 3}
TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")
INVALID = object()


def parse_time(v):
    """(value, bad)."""
    if v is None or v == "":
        return None, False
    if not isinstance(v, str) or not TIME.match(v):
        return None, True
    try:
        return datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ"), False
    except ValueError:
        return None, True


def _load(body):
    try:
        return json.loads(body)
    except ValueError:
        return INVALID


def kept_items(pages):
    """(run_id, repo_id, endpoint, page, position, fetched_at, value) of kept pages."""
    distinct = {}
    for p in pages:
        distinct[(p["run_id"], p["repo_id"], p["endpoint"], p["page"])] = p
    fetches = defaultdict(list)
    for p in distinct.values():
        fetches[(p["run_id"], p["repo_id"], p["endpoint"])].append(p)
    out = []
    for (run, rid, ep), rows in fetches.items():
        cap = CAPS.get(ep, 0)
        loaded = {r["page"]: _load(r["body"]) for r in rows}
        empties = [pg for pg, v in loaded.items()
                   if ep != "repository" and isinstance(v, list) and len(v) == 0]
        first_empty = min(empties) if empties else None
        for r in rows:
            pg = r["page"]
            if not (1 <= pg <= cap) or (first_empty is not None and pg >= first_empty):
                continue
            v = loaded[pg]
            shape_ok = isinstance(v, dict) if ep == "repository" else isinstance(v, list)
            if v is INVALID or not shape_ok:
                out.append((run, rid, ep, pg, 0, r["fetched_at"], INVALID))
            elif ep == "repository":
                out.append((run, rid, ep, pg, 1, r["fetched_at"], v))
            else:
                for i, item in enumerate(v):
                    out.append((run, rid, ep, pg, i + 1, r["fetched_at"], item))
    return out


def _get(d, *path):
    for k in path:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def _static_reasons(items):
    reasons = set()
    for (_, _, ep, _, pos, _, v) in items:
        if v is INVALID:
            reasons.add("invalid_json")
            continue
        if ep == "repository":
            if _get(v, "id") is None:
                reasons.add("missing_key")
            if parse_time(_get(v, "created_at"))[1]:
                reasons.add("bad_time")
        elif ep == "contributors":
            if _get(v, "login") is None:
                reasons.add("missing_key")
        elif ep == "commits":
            if _get(v, "sha") is None:
                reasons.add("missing_key")
            if isinstance(_get(v, "commit", "author"), dict) and \
                    parse_time(_get(v, "commit", "author", "date"))[1]:
                reasons.add("bad_time")
        elif ep == "pulls":
            if _get(v, "id") is None:
                reasons.add("missing_key")
            if any(parse_time(_get(v, t))[1] for t in ("created_at", "closed_at", "merged_at")):
                reasons.add("bad_time")
        elif ep == "issues":
            if isinstance(v, dict) and "pull_request" in v:
                continue
            if _get(v, "id") is None:
                reasons.add("missing_key")
            if any(parse_time(_get(v, t))[1] for t in ("created_at", "closed_at")):
                reasons.add("bad_time")
    return reasons


def replay(pages, stored):
    """Apply all runs in order; returns (tables as dicts of rows, rejected set)."""
    repos = {r["id"]: dict(r) for r in stored["repositories"]}
    names = {r["full_name"]: r["id"] for r in stored["repositories"]}
    contributors = {(r["repo_id"], r["username"]): dict(r) for r in stored["contributors"]}
    commits = {r["sha"]: dict(r) for r in stored["commits"]}
    prs = {r["id"]: dict(r) for r in stored["pull_requests"]}
    issues = {r["id"]: dict(r) for r in stored["issues"]}
    by_fetch = defaultdict(list)
    for it in kept_items(pages):
        by_fetch[(it[0], it[1])].append(it)
    rejected = set()
    for run in sorted({k[0] for k in by_fetch}):
        def fetch_order(key):
            objs = [it for it in by_fetch[key] if it[2] == "repository" and it[6] is not INVALID]
            first = min(it[5] for it in by_fetch[key])
            return (objs[0][5] if objs else first, key[1])
        accepted = []
        for key in sorted((k for k in by_fetch if k[0] == run), key=fetch_order):
            items = by_fetch[key]
            reasons = _static_reasons(items)
            if reasons:
                rejected |= {(key[0], key[1], r) for r in reasons}
                continue
            obj = next((it[6] for it in items if it[2] == "repository"), None)
            if obj is not None:
                owner = names.get(obj.get("full_name"))
                if owner is not None and owner != obj["id"]:
                    rejected.add((key[0], key[1], "full_name_taken"))
                    continue
                claimed = obj["id"] in names.values()
                if obj["id"] not in repos and not claimed:
                    # A new id owns the name of its first accepted object.
                    names.setdefault(obj.get("full_name"), obj["id"])
            accepted.extend(items)
        for (run_id, rid, ep, pg, pos, fetched, v) in sorted(
                accepted, key=lambda it: (it[5], it[1], it[3], it[4])):
            if ep == "repository":
                counts = {"stars": v.get("stargazers_count"), "forks": v.get("forks_count"),
                          "watchers": v.get("watchers_count"),
                          "open_issues": v.get("open_issues_count"), "collected_at": fetched}
                if v["id"] in repos:
                    repos[v["id"]].update(counts)
                else:
                    repos[v["id"]] = dict(id=v["id"], name=v.get("name"),
                                          full_name=v.get("full_name"),
                                          language=v.get("language"),
                                          created_at=parse_time(v.get("created_at"))[0], **counts)
            elif ep == "contributors":
                contributors[(rid, v["login"])] = dict(repo_id=rid, username=v["login"],
                                                       contributions=v.get("contributions"),
                                                       collected_at=fetched)
            elif ep == "commits":
                if v["sha"] in commits:
                    continue
                author = _get(v, "commit", "author")
                has = isinstance(author, dict)
                message = _get(v, "commit", "message") if has else None
                commits[v["sha"]] = dict(
                    repo_id=rid, sha=v["sha"], author=author.get("name") if has else None,
                    commit_date=parse_time(author.get("date"))[0] if has else None,
                    message=(message or "")[:500] if has else "", collected_at=fetched)
            elif ep == "pulls":
                upd = dict(status=v.get("state"), closed_at=parse_time(v.get("closed_at"))[0],
                           merged_at=parse_time(v.get("merged_at"))[0], collected_at=fetched)
                if v["id"] in prs:
                    prs[v["id"]].update(upd)
                else:
                    prs[v["id"]] = dict(id=v["id"], repo_id=rid,
                                        created_at=parse_time(v.get("created_at"))[0], **upd)
            elif ep == "issues":
                if "pull_request" in v:
                    continue
                upd = dict(status=v.get("state"), closed_at=parse_time(v.get("closed_at"))[0],
                           collected_at=fetched)
                if v["id"] in issues:
                    issues[v["id"]].update(upd)
                else:
                    issues[v["id"]] = dict(id=v["id"], repo_id=rid,
                                           created_at=parse_time(v.get("created_at"))[0], **upd)
    tables = {"repositories": repos, "contributors": contributors, "commits": commits,
              "pull_requests": prs, "issues": issues}
    return {k: list(v.values()) for k, v in tables.items()}, rejected
