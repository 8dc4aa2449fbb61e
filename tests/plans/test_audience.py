import re
import zlib
from bisect import bisect_right
from collections import Counter
from datetime import timedelta

from logloom.plans import audience
from tests.support import rules
from tests.support.compare import assert_rows, group_by_key, collect_rows


def strip_query_and_fragment(url):
    return re.split("[?#]", url)[0]


def test_client_sessions(result, data):
    expected = [
        (
            s[0].client_ip,
            s[0].start_time,
            s[-1].start_time,
            len(s),
            sum(row.failed for row in s),
        )
        + (s[0].operation_name, s[-1].operation_name)
        for s in rules.sessionize(data.requests)
    ]
    assert_rows(result(audience.client_sessions), expected)


def test_client_bursts(result, data):
    expected = []
    for client, rows in group_by_key(data.requests, lambda row: row.client_ip).items():
        times = sorted(row.start_time for row in rows)
        window_counts = [
            bisect_right(times, t) - bisect_right(times, t - timedelta(minutes=1))
            for t in times
        ]
        if (peak := max(window_counts)) > 10:
            over_limit_count = sum(count > 10 for count in window_counts)
            expected.append(
                (
                    client,
                    len(rows),
                    peak,
                    times[window_counts.index(peak)],
                    over_limit_count,
                )
            )
    assert_rows(result(audience.client_bursts), expected)


def test_checkout_funnel(result, data):
    def count_completed_steps(session):
        remaining_steps = ["/item/.*", "/cart", "/checkout"]
        for row in session:
            if remaining_steps and re.fullmatch(
                remaining_steps[0], strip_query_and_fragment(row.target)
            ):
                remaining_steps.pop(0)
        return 3 - len(remaining_steps)

    sessions_by_day = group_by_key(
        rules.sessionize(data.requests), lambda session: session[0].start_time.date()
    )
    expected = [
        (
            day,
            *(
                sum(count_completed_steps(session) >= step for session in sessions)
                for step in range(4)
            ),
        )
        for day, sessions in sessions_by_day.items()
    ]
    assert_rows(result(audience.checkout_funnel), expected)


def test_user_retention(result, data):
    authenticated = [
        r
        for r in data.requests + data.records
        if r.auth_user is not None and r.start_time
    ]
    active_users = Counter()
    for rows in group_by_key(authenticated, lambda row: row.auth_user).values():
        days = {row.start_time.date() for row in rows}
        active_users.update((min(days), (day - min(days)).days) for day in days)
    expected = [
        (day, offset, n, active_users[day, 0], n / active_users[day, 0])
        for (day, offset), n in active_users.items()
    ]
    assert_rows(result(audience.user_retention), expected)


def test_linked_accounts(result, data):
    edges = {(r.auth_user, r.client_ip) for r in data.requests if r.auth_user}
    edges = {(user, address) for user, address in edges if address not in ("", "-")}
    expected = []
    while edges:
        users, addresses, prev_size = {min(edges)[0]}, set(), 0
        while prev_size < len(users):
            prev_size = len(users)
            addresses = {address for user, address in edges if user in users}
            users = {user for user, address in edges if address in addresses}
        expected += [(user, min(users), len(users), len(addresses)) for user in users]
        edges = {edge for edge in edges if edge[0] not in users}
    assert_rows(result(audience.linked_accounts), expected)


def test_page_importance(result, data):
    transitions = [
        (strip_query_and_fragment(row.http_referer), strip_query_and_fragment(row.url))
        for row in data.requests
        if row.http_referer
    ]
    edges = [(src, dst) for src, dst in transitions if src != dst]
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    pages = in_degree.keys() | out_degree.keys()
    scores = {page: 1 / len(pages) for page in pages}
    for _ in range(20):
        dangling_mass = sum(
            score for page, score in scores.items() if not out_degree[page]
        )
        contributions = {page: dangling_mass / len(pages) for page in pages}
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    expected = [
        (page, in_degree[page], out_degree[page], scores[page]) for page in pages
    ]
    assert_rows(result(audience.page_importance), expected)


def test_distinct_client_estimates(result, data):
    by_host_day = group_by_key(
        data.requests, lambda row: (row.host, row.start_time.date())
    )
    actual = collect_rows(result(audience.distinct_client_estimates))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(rows)) for k, rows in by_host_day.items()
    )
    for host, day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7), estimates):
            rows = [
                row
                for offset in range(window_days)
                for row in by_host_day.get((host, day - timedelta(offset)), [])
            ]
            exact_count = len({row.client_ip for row in rows})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_bot_scores_cover_every_client(result, data):
    labelled = {
        row.client_ip for row in data.table("client_labels") if row.is_bot is not None
    }
    expected = []
    for client, count in Counter(row.client_ip for row in data.requests).items():
        split = "train" if zlib.crc32(client.encode()) % 4 else "test"
        expected.append((client, split if client in labelled else "unlabelled", count))
    scores = result(audience.bot_scores)
    valid_scores = scores.filter(
        "bot_score BETWEEN 0 AND 1 AND predicted_bot = (bot_score > 0.5)"
    )
    assert_rows(valid_scores.select("client_ip", "split", "requests"), expected)
