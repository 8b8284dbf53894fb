"""Declared schemas of the inputs and outputs.

Numbers stay strings throughout: some carry leading zeros, masks such as
``158********`` or a ``+86`` prefix, and all comparisons are on exact text.
"""

# The eight profile attributes of a report, in their output order.
PROFILE_FIELDS = (
    "user_mobile",
    "real_name",
    "identity_code",
    "channel_src",
    "channel_attr",
    "created_time",
    "channel_type",
    "channel_code",
)

# The seven profile attributes besides the owner's number.
PROFILE_ATTRS = PROFILE_FIELDS[1:]

# One carrier report as JSON.  Every leaf is read as text: a JSON number keeps
# its text, a JSON null becomes NULL.  call_time is checked for integer text
# afterwards, so that "n/a", 12.5 and "12.5" can be told apart from 12.
REPORT_TYPE = """STRUCT<
user_mobile STRING, real_name STRING, identity_code STRING, channel_src STRING,
channel_attr STRING, created_time STRING, channel_type STRING, channel_code STRING,
task_data STRUCT<
  call_info: ARRAY<STRUCT<call_record: ARRAY<STRUCT<
    call_other_number: STRING, call_start_time: STRING, call_address: STRING,
    call_time: STRING, call_type_name: STRING>>>>,
  sms_info: ARRAY<STRUCT<sms_record: ARRAY<STRUCT<
    msg_other_num: STRING, msg_start_time: STRING, msg_type: STRING>>>>,
  account_info: MAP<STRING, STRING>>>
"""

# Directed edge table.
EDGE_SCHEMA = "src STRING, dst STRING, calltime_sum BIGINT, calltime_cnt BIGINT"

# Columns of the 15-column vertex table, in order, with their types.
VERTEX_COLUMNS = (
    ("user_mobile", "string"),
    ("calltime_sum", "bigint"),
    ("call_cnt", "bigint"),
    ("callingtime_sum", "bigint"),
    ("calling_cnt", "bigint"),
    ("calledtime_sum", "bigint"),
    ("called_cnt", "bigint"),
    ("real_name", "string"),
    ("identity_code", "string"),
    ("channel_src", "string"),
    ("channel_attr", "string"),
    ("created_time", "string"),
    ("channel_type", "string"),
    ("channel_code", "string"),
    ("file_people", "boolean"),
)

VERTEX_SCHEMA = ", ".join(f"{name} {kind.upper()}" for name, kind in VERTEX_COLUMNS)

# Columns of a deduplicated call, the grain of most audits.
CALL_COLUMNS = (
    "user_mobile",
    "call_other_number",
    "call_start_time",
    "call_address",
    "call_time",
    "call_type_name",
)

# Call type labels written by the carriers: the owner placed the call, or the
# owner received it.  Any other label (call forwarding, unknown) is neither.
OUTGOING = "主叫"
INCOMING = "被叫"

# Exposure table stored between the scoring and ranking jobs.
EXPOSURE_SCHEMA = (
    "user_mobile STRING, over_num BIGINT, over_calltime_mean DOUBLE, over_callcnt_mean DOUBLE"
)
