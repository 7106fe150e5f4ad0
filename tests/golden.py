"""A hand-sized dataset with NULLs, ties and thresholds; made up for the tests."""

from datetime import datetime, timedelta

from forgemetrics import schemas

T0 = datetime(2024, 3, 1)


def _ts(s):
    return datetime.fromisoformat(s) if s else None


def golden_tables(spark):
    repos = [
        (1, "alpha", "acme/alpha", 12000, 800, None, None, "Python", None, None),
        (2, "beta", "acme/beta", 1000, 100, None, None, "Go", None, None),
        (3, "gamma", "orbit/gamma", 500, None, None, None, "Python", None, None),
        (4, "alpha", "orbit/alpha", None, 4, None, None, None, None, None),
        (5, "delta", "solo/delta", 0, 0, None, None, "Rust", None, None),
    ]
    commits = [
        (1, "a1", "ann", _ts("2024-03-01 00:00:00"), "", None),
        (1, "a2", "ann", _ts("2024-03-01 23:59:59"), "", None),
        (1, "a3", "Bo Smith", _ts("2024-03-02 10:00:00"), "", None),
        (2, "b1", "ann", _ts("2024-03-01 12:00:00"), "", None),
        (2, "b2", "di", _ts("2024-03-05 08:00:00"), "", None),
        (2, "b3", None, _ts("2024-03-01 09:00:00"), "", None),
        (3, "c1", "di", None, "", None),
        (4, "d1", "cy", _ts("2024-03-05 09:00:00"), "", None),
    ]
    contributors = [(1, "ann", 100, None), (2, "ann", 21, None), (1, "bo", 40, None),
                    (2, "di", 7, None), (3, "cy", None, None)]
    hour = timedelta(hours=1)
    prs = [
        (11, 1, "closed", T0, T0 + hour, T0 + hour, None),
        (12, 1, "closed", T0, T0 + hour, T0 + hour, None),
        (13, 1, "open", T0, None, None, None),
        (21, 2, "closed", T0, T0 + hour, None, None),
        (31, 3, "closed", T0, T0 + hour, T0 + hour, None),
        (32, 3, "open", T0, None, None, None),
    ]
    day = timedelta(days=1)
    issues = [
        (101, 1, "closed", T0, T0 + day, None),
        (102, 1, "closed", T0, T0 + 2.5 * day, None),
        (103, 1, "open", T0, None, None),
        (201, 2, "closed", T0, T0 + 45 * day, None),
        (301, 3, "open", T0, None, None),
        (501, 5, "closed", T0, T0 + 30 * day, None),
    ]
    return {
        "repositories": spark.createDataFrame(repos, schemas.REPOSITORIES),
        "commits": spark.createDataFrame(commits, schemas.COMMITS),
        "contributors": spark.createDataFrame(contributors, schemas.CONTRIBUTORS),
        "pull_requests": spark.createDataFrame(prs, schemas.PULL_REQUESTS),
        "issues": spark.createDataFrame(issues, schemas.ISSUES),
    }
