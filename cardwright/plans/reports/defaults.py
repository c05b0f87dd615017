"""Default parameters for the standard reports: country, competitor, dates, amount range and volume threshold."""

from datetime import date
from decimal import Decimal

COUNTRY = "Germany"
COMPETITOR_NAME = "Non Institute"
REPORT_DATES = (date(2015, 4, 29), date(2018, 7, 20), date(2024, 3, 13))
MIN_AMOUNT = Decimal(350)
MAX_AMOUNT = Decimal(400)
VOLUME_THRESHOLD = 400
TOP_DAYS = 5
TOP_COMPANIES = 1
