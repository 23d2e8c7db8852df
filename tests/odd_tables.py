"""Small synthetic input tables with nulls, ties, duplicates and edge-case strings."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from chalkline.schemas import INPUT_TABLES, SHEET_COLUMNS, USER_PROFILE, VIDEOS
from tests.support import create_arrow_table

TEXTS = (None, "", " ", "NA", "😀", 'a,"b"\\', "x" * 256)
COUNTS = (None, 0, -3, 1, 7, 500, 2**40)
HANDLES = ("", "ann", "Ann", "bo", "bo ", "cy")
USER_IDS = (None, "", "1", "2", "3", "ann", "😀")
HEADERS = {
    "a.csv": ",".join(SHEET_COLUMNS),
    "b c.csv": "",
    "я.csv": "source,name,order_date,amount,subjects,duration,course_name,note",
}


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every input table to `output_dir` as Parquet, using a fixed random seed."""
    factory = _RowFactory(0)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(getattr(factory, name)(), schema),
            output_dir / f"{name}.parquet",
        )


class _RowFactory(random.Random):
    """Random row generator with a method named after each input table."""

    def one_of(self, *values):
        return self.choice(values)

    def ids(self, count):
        return self.sample(range(-(10**6), 10**6), count)

    def time(self, days_back):
        """Return a random half-hour-aligned timestamp, so ties and boundary values are common."""
        return datetime(2024, 2, 1) - timedelta(
            minutes=30 * self.randrange(48 * days_back)
        )

    def cells(self):
        return (
            self.choice(TEXTS),
            self.one_of(None, "web", "Web"),
            self.one_of(
                None, "2023-01-31", " 13.01.2023 10:00", "01/02/2023", "2023-02-30"
            ),
            self.one_of(None, "1 200,505", "-7", "1e8", "9" * 20, "free"),
            self.one_of(None, "Math", "Art,\xa0Math,", "math,Math", "null", "y" * 101),
            self.one_of("Exam", "Exam", *TEXTS),
            self.one_of("Year", *TEXTS),
        )

    def order_csv_lines(self):
        for file_name, header in HEADERS.items():
            buffer = io.StringIO()
            csv.writer(buffer).writerows(self.cells() for _ in range(120))
            lines = [header, "", *buffer.getvalue().splitlines(), ",,,,,,,,,,", header]
            for line_no, line in enumerate(lines, 1):
                yield self.getrandbits(60), file_name, line_no, line

    def raw_orders(self):
        rows = [self.cells() for _ in range(200)] + [("a\r\nb",), (*[""] * 7, "filler")]
        return [(row_id, *row) for row_id, row in zip(self.ids(len(rows)), rows)]

    def subjects(self):
        return [(1, "Math"), (3, "Math "), (4, "z" * 101)]

    def courses(self):
        return [
            (1, "Exam", 1),
            (2, "Exam", 3),
            (4, "Exam", 4),
            (5, "Exam", 5),
            (6, " ", 1),
        ]

    def packages(self):
        return [(2, "Year"), (3, " ")]

    def course_orders(self):
        for order_id in self.ids(300):
            yield (
                order_id,
                self.one_of(1000, 1000, 1, 2),
                self.one_of(None, *range(1, 9)),
                self.one_of(None, *range(1, 6)),
                self.one_of(
                    date(1000, 1, 1),
                    date(2023, 1, 31),
                    date(2023, 2, 1),
                    date(2024, 1, 1),
                ),
                Decimal(self.one_of("0", "-5.50", "99999999.99")),
                self.one_of("completed", "completed", "x" * 21),
            )

    def accounts(self):
        for username in HANDLES:
            refreshed_at = self.one_of(
                None, datetime(2024, 1, 31, 23), datetime(2024, 1, 31, 23, 30)
            )
            yield username, self.one_of(None, None, "/@", "/@bo?x"), refreshed_at

    def page_element(self):
        stats = self.one_of(
            None, {"digg_count": self.choice(COUNTS), "play_count": self.choice(COUNTS)}
        )
        video = {
            "id": self.one_of(None, "hot", str(self.randrange(250, 500))),
            "description": self.choice(TEXTS),
            "create_time": self.one_of(None, "1700000000", "17000000000", "-1", "7\n"),
            "stats": stats,
        }
        return self.one_of(None, video, video)

    def api_calls(self):
        for call_id in self.ids(200):
            user_info = {
                "profile": {
                    "id": self.choice(USER_IDS),
                    "signature": self.one_of(None, ""),
                },
                "stats": self.one_of(None, {"follower_count": self.choice(COUNTS)}),
            }
            call = (
                call_id,
                self.one_of("stranger", *HANDLES),
                self.one_of("extract_users", ""),
                self.time(2),
                self.one_of(None, user_info),
                self.one_of(None, [], [self.page_element() for _ in range(25)]),
                self.one_of(None, math.nan, math.inf, 0.5, 0.5, self.random()),
                self.one_of(None, self.random()),
                self.one_of(None, None, None, "", "Timeout after 429"),
            )
            yield from [call] * self.one_of(1, 1, 3)

    def social_users(self):
        return [
            ("", "bo"),
            ("1", "ann", "x" * 256),
            ("2", "", "", "\n😀", 1, 2, None, self.time(1)),
        ]

    def video(self, video_id):
        create_time = self.one_of(
            None, datetime(1970, 1, 1), datetime(2023, 10, 1), self.time(300)
        )
        counts = (self.choice(COUNTS) for _ in range(4))
        collected_at = self.one_of(
            None, self.time(2), self.time(2) - timedelta(microseconds=1)
        )
        return (
            video_id,
            self.choice(USER_IDS),
            self.choice(TEXTS),
            create_time,
            *counts,
            collected_at,
        )

    def videos(self):
        return [self.video(str(index)) for index in range(300)]

    def topic_messages(self):
        for message_id in self.ids(600):
            video = self.video(
                self.one_of(None, 7, "hot", str(self.randrange(280, 320)))
            )
            user = self.choice(USER_IDS), self.one_of(None, "ann", "ann", "bo")
            document = self.one_of(
                {"type": "video_data", "data": dict(zip(VIDEOS.names, video))},
                {"type": "user_data", "data": dict(zip(USER_PROFILE.names, user))},
            )
            text = json.dumps(document, default=datetime.isoformat)
            invalid_text = self.one_of(
                None, "", "{}", "[]", '{"type": "video_data"}', text[:-1]
            )
            value = self.one_of(invalid_text, text, text, text)
            yield message_id, self.time(8), self.choice(TEXTS), value

    def site_events(self):
        for delivery_id in self.ids(1500):
            received_at = self.one_of(self.time(1), self.time(14))
            delay = timedelta(minutes=self.one_of(0, 0, 30, 60, 61, -300, 3000))
            yield (
                delivery_id,
                self.one_of(
                    7,
                    delivery_id,
                    delivery_id,
                    received_at.toordinal() * 24 + received_at.hour,
                ),
                None if self.random() < 0.1 else received_at - delay,
                received_at,
                self.one_of(None, 1000, 1000, self.randrange(40)),
                self.one_of(None, "", "a/b", *["view", "click", "purchase"] * 3),
                self.one_of(None, 1, 1, 9),
                self.one_of(None, Decimal("-0.01"), Decimal("99999999.99")),
                self.choice(TEXTS),
            )
