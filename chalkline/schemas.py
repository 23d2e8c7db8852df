"""Schema definitions for the input and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
TEXT_LIST = ArrayType(TEXT)

# Maximum string lengths accepted by the warehouse, in code points.
MAX_NAME_LENGTH = 255
MAX_SUBJECT_LENGTH = 100
MAX_STATUS_LENGTH = 20


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a StructType from the fields of `bases`, followed by `fields`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Orders

SHEET_COLUMNS = (
    "name",
    "source",
    "order_date",
    "amount",
    "subjects",
    "course_name",
    "duration",
)
SHEET_CELLS = build_struct(**dict.fromkeys(SHEET_COLUMNS, TEXT))

ORDER_CSV_LINES = build_struct(
    line_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT
)
RAW_ORDERS = build_struct(
    build_struct(row_id=LONG), SHEET_CELLS, empty1=TEXT, empty2=TEXT
)
SUBJECTS = build_struct(subject_id=LONG, subject_name=TEXT)
COURSES = build_struct(course_id=LONG, course_name=TEXT, subject_id=LONG)
PACKAGES = build_struct(package_id=LONG, package_name=TEXT)
PACKAGE_COURSES = build_struct(package_id=LONG, course_id=LONG)
COURSE_ORDERS = build_struct(
    order_id=LONG,
    user_id=LONG,
    course_id=LONG,
    package_id=LONG,
    order_date=DATE,
    amount=MONEY,
    payment_status=TEXT,
)
STAGED_ORDERS = build_struct(
    user_id=LONG,
    course_name=TEXT,
    subjects=TEXT_LIST,
    package_name=TEXT,
    order_date=DATE,
    amount=MONEY,
    payment_status=TEXT,
)
FLAT_ORDERS = build_struct(
    name=TEXT,
    source=TEXT,
    order_date=TIMESTAMP,
    amount=LONG,
    subjects=TEXT,
    course_name=TEXT,
    duration=TEXT,
)
REJECTED_ORDERS = build_struct(
    build_struct(file_name=TEXT), SHEET_CELLS, reasons=TEXT_LIST
)
MONTHLY_SALES = build_struct(
    month=TEXT,
    course_name=TEXT,
    subject_name=TEXT,
    sales_count=LONG,
    total_revenue=MONEY_TOTAL,
    new_sales=LONG,
)

# Social

COUNTER_COLUMNS = ("like_count", "comment_count", "view_count", "share_count")
COUNTERS = build_struct(**dict.fromkeys(COUNTER_COLUMNS, LONG))

ACCOUNTS = build_struct(username=TEXT, url=TEXT, refreshed_at=TIMESTAMP)
USER_INFO = build_struct(
    profile=build_struct(id=TEXT, nickname=TEXT, signature=TEXT),
    stats=build_struct(
        follower_count=LONG, following_count=LONG, heart_count=LONG, video_count=LONG
    ),
)
VIDEO_PAGE = ArrayType(
    build_struct(
        id=TEXT,
        description=TEXT,
        create_time=TEXT,
        stats=build_struct(
            digg_count=LONG, comment_count=LONG, play_count=LONG, share_count=LONG
        ),
    )
)
API_RESPONSES = build_struct(
    call_id=LONG,
    username=TEXT,
    step=TEXT,
    fetched_at=TIMESTAMP,
    user_info=USER_INFO,
    video_page=VIDEO_PAGE,
)
API_CALLS = build_struct(
    API_RESPONSES, duration_s=DOUBLE, progress=DOUBLE, error_text=TEXT
)
USER_PROFILE = build_struct(
    id=TEXT,
    username=TEXT,
    display_name=TEXT,
    bio=TEXT,
    follower_count=LONG,
    following_count=LONG,
)
SOCIAL_USERS = build_struct(USER_PROFILE, created_at=TIMESTAMP, updated_at=TIMESTAMP)
VIDEOS = build_struct(
    build_struct(id=TEXT, user_id=TEXT, caption=TEXT, create_time=TIMESTAMP),
    COUNTERS,
    collected_at=TIMESTAMP,
)
VIDEO_METRICS_HOURLY = build_struct(
    build_struct(video_id=TEXT, hour=TIMESTAMP), COUNTERS, collected_at=TIMESTAMP
)
SEEN_VIDEOS = build_struct(id=TEXT, seen_at=TIMESTAMP)
TOPIC_MESSAGES = build_struct(
    message_id=LONG, sent_at=TIMESTAMP, msg_key=TEXT, msg_value=TEXT
)
VIDEO_MESSAGES = build_struct(build_struct(message_id=LONG), VIDEOS)
USER_MESSAGES = build_struct(
    build_struct(message_id=LONG, sent_at=TIMESTAMP), USER_PROFILE
)
VIDEO_METRICS_REALTIME = build_struct(VIDEO_MESSAGES, engagement_score=DOUBLE)

# Events

SITE_EVENTS = build_struct(
    delivery_id=LONG,
    event_id=LONG,
    ts=TIMESTAMP,
    received_at=TIMESTAMP,
    user_id=LONG,
    event_type=TEXT,
    course_id=LONG,
    amount=MONEY,
    props=TEXT,
)

# Logs

LOAD_LOG = build_struct(
    run_ts=TIMESTAMP,
    file_name=TEXT,
    data_lines=LONG,
    blank_lines=LONG,
    rejected_rows=LONG,
    loaded_rows=LONG,
    defaulted_dates=LONG,
    defaulted_amounts=LONG,
    loaded_amount=MONEY_TOTAL,
    total_batches=LONG,
)
ORDER_LOADS = build_struct(
    load_id=LONG,
    source=TEXT,
    run_ts=TIMESTAMP,
    checksum=TEXT,
    first_id=LONG,
    end_id=LONG,
    finished=BOOLEAN,
)
STEP_LOG = build_struct(
    run_ts=TIMESTAMP,
    attempt=INT,
    step=TEXT,
    progress=DOUBLE,
    row_count=LONG,
    duration_s=DOUBLE,
    rows_per_second=DOUBLE,
    error_text=TEXT,
)
INGEST_LOG = build_struct(
    run_ts=TIMESTAMP, users_count=LONG, videos_count=LONG, seen_total=LONG
)
SCHEDULED_CALLS = build_struct(call_id=LONG, fetched_at=TIMESTAMP)
UNREADABLE_LINES = build_struct(file=TEXT, line_text=TEXT)
MODEL_METRICS = build_struct(model=TEXT, metric=TEXT, value=DOUBLE)
REJECTED_ROWS = build_struct(
    table_name=TEXT, row_key=TEXT, row_json=TEXT, reasons=TEXT_LIST
)

INPUT_TABLES = {
    "order_csv_lines": ORDER_CSV_LINES,
    "raw_orders": RAW_ORDERS,
    "subjects": SUBJECTS,
    "courses": COURSES,
    "packages": PACKAGES,
    "course_orders": COURSE_ORDERS,
    "accounts": ACCOUNTS,
    "api_calls": API_CALLS,
    "social_users": SOCIAL_USERS,
    "videos": VIDEOS,
    "topic_messages": TOPIC_MESSAGES,
    "site_events": SITE_EVENTS,
}
