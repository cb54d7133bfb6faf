"""Default job settings for the example site. Override them with your own site's values."""

from datetime import UTC, date, datetime

AS_OF = datetime(2025, 3, 1, 0, 30, tzinfo=UTC)
RUN_DATE = AS_OF.date()
MONTH_START = datetime(2025, 3, 1, tzinfo=UTC)
MONTH_END = datetime(2025, 4, 1, tzinfo=UTC)
MESSAGES_SINCE = date(2025, 2, 14)
FAILURE_MODEL_CUTOFF = datetime(2025, 2, 18, tzinfo=UTC)
FORECAST_START = datetime(2025, 2, 22, tzinfo=UTC)

SITE_CODE = "FLT"
DEFAULT_DOMAIN = "default.example.test"
# (computer name substring, location) rules, evaluated in order.
SITE_RULES = (
    ("ALD", "Alderwick"),
    ("BRX", "Brixmoor"),
    ("CVN", "Corvane"),
    ("DUN", "Dunmere"),
    ("ELS", "Elsford"),
)

APPLICATION = "Harbor VPN 4.2"
IMPORT_FOLDER = "OS Deployment"
ROOT_CERTIFICATE_SERIAL = "00c0ffee15600d01"
ENROLLMENT_URL = "https://enroll.example.test/discovery.svc"
STATE_TOPIC = "5eed0001-0a0b-4c0d-8e0f-00000000c0de"
CLIENT_ADDRESS = "192.0.2.10"
