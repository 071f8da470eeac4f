"""Hour bands of the ridership files.

Every ridership line carries 20 counts: one per hour from 05:00 to 24:00 and
one open-ended band for riders after midnight.  Tables store them under
column-safe names; reports use the header labels of the published files.
"""

# Column names of the 20 band counts, in file order.
BAND_COLUMNS = [
    "b05_06", "b06_07", "b07_08", "b08_09", "b09_10", "b10_11", "b11_12",
    "b12_13", "b13_14", "b14_15", "b15_16", "b16_17", "b17_18", "b18_19",
    "b19_20", "b20_21", "b21_22", "b22_23", "b23_24", "b24_plus",
]

# Header labels of the same bands as printed in the published files.
BAND_LABELS = [
    "05~06", "06~07", "07~08", "08~09", "09~10", "10~11", "11~12",
    "12~13", "13~14", "14~15", "15~16", "16~17", "17~18", "18~19",
    "19~20", "20~21", "21~22", "22~23", "23~24", "24~",
]

LABEL_OF = dict(zip(BAND_COLUMNS, BAND_LABELS))

# The four key fields that precede the bands on every ridership line.
KEY_COLUMNS = ["service_date", "station_no", "station_name", "direction"]

# Values of the direction field.
BOARDING = "승차"
ALIGHTING = "하차"

# Korean column names used by the coordinate table and the map query.
KO_STATION_NO = "역번호"
KO_STATION_NAME = "역명"
KO_LATITUDE = "위도"
KO_LONGITUDE = "경도"

# Coordinate targets and the English names our outputs use for them.
COORDINATE_TARGETS = [
    (KO_STATION_NO, "station_no"),
    (KO_STATION_NAME, "station_name"),
    (KO_LATITUDE, "latitude"),
    (KO_LONGITUDE, "longitude"),
]
