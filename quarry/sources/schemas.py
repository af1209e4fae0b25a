"""Declared schemas of the CSV inputs the jobs read.

CSV carries no types, so every job that reads CSV declares them rather than
inferring: inference costs an extra pass over the files and can pick a
different type on a different sample.
"""

# Order lines of the retailer: the 25 columns of the order file followed by the
# two arrival columns (the file a row came in and when it arrived).
RETAIL_SCHEMA = (
    "ordernumber BIGINT, quantityordered INT, priceeach DOUBLE, orderlinenumber INT, "
    "sales DOUBLE, orderdate STRING, status STRING, qtr_id INT, month_id INT, year_id INT, "
    "productline STRING, msrp INT, productcode STRING, customername STRING, phone STRING, "
    "addressline1 STRING, addressline2 STRING, city STRING, state STRING, postalcode STRING, "
    "country STRING, territory STRING, contactlastname STRING, contactfirstname STRING, "
    "dealsize STRING, source_file STRING, arrived_at TIMESTAMP"
)

# Daily weather history per station; the date stays text because it is dirty.
WEATHER_SCHEMA = (
    "station STRING, date STRING, temperaturemin DOUBLE, temperaturemax DOUBLE, "
    "precipitation DOUBLE, snowfall DOUBLE, snowdepth DOUBLE, avgwindspeed DOUBLE, "
    "fastest2minwindspeed DOUBLE"
)

# Rows of the dirty point files.
POINT_CSV_SCHEMA = "a DOUBLE, b DOUBLE, LABEL STRING"

# The yearly weather summary as written to and read back from CSV.
YEARLY_REPORT_SCHEMA = (
    "year INT, min_value DOUBLE, max_value DOUBLE, n BIGINT, mean_value DOUBLE"
)
