"""Analytics over the report table: regional, temporal, plate, author and overview reports.

Each function takes a DataFrame with at least the five business columns of a
report and returns a DataFrame.  Aggregates run as partial + final hash
aggregates, so a hot plate or region is combined map-side before any shuffle;
windows only ever run over already grouped rows whose number is bounded by the
number of regions, months or hours.
"""
