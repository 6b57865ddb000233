"""A synthetic market dataset small enough to verify by hand, with its expected reports."""

# AAA has quotes on both sides of each date boundary. BETA CORP matches ALPHA only if its two tickers are
# averaged before rounding. CCC has no 2016 quotes and changes by exactly -2.5% and +2.5%. DDD has a single
# 2016 quote. EEE has one quote and a semicolon in its name. ORP is unlisted and NOP has no quotes.
STOCK_LINES = """\
ticker,exchange,name,sector,industry
AAA,NASDAQ,"ALPHA, INC.",TECH,SOFTWARE
BBA,NYSE,BETA CORP,TECH,"CHIPS, BOARDS"
BBB,NYSE,BETA CORP,TECH,"CHIPS, BOARDS"
CCC,NYSE,"GAMMA, LTD.",ENERGY,"OIL, GAS"
DDD,NASDAQ,DELTA CO,ENERGY,DRILLING
EEE,NYSE,EPSILON; SONS,N/A,N/A
NOP,NYSE,NO PRICES CO,FINANCE,BANKS
""".splitlines()

PRICE_LINES = """\
ticker,open,close,adj_close,low,high,volume,date
AAA,11,10,9,8,12,999,2007-12-31
AAA,51,50,49,48,52,100,2008-01-01
AAA,101,100,99,98,102,100,2016-01-04
AAA,91,90,89,88,92,200,2016-06-01
AAA,111,110,109,108,112,300,2016-12-30
AAA,101,100,99,98,102,100,2017-01-03
AAA,96,95,94,93,97,100,2017-12-29
AAA,101,100,99,98,102,100,2018-01-02
AAA,126,125,124,123,127,111,2018-12-31
AAA,901,900,899,898,902,999,2019-01-01
BBA,41,40,39,38,42,10,2016-01-04
BBA,43,42,41,40,44,10,2016-12-30
BBA,41,40,39,38,42,10,2017-01-03
BBA,37,36,35,34,38,10,2017-12-29
BBA,41,40,39,38,42,10,2018-01-02
BBA,49,48,47,46,50,10,2018-12-31
BBB,21,20,19,18,22,20,2016-01-04
BBB,24,23.1,22,21,25,20,2016-12-30
BBB,21,20,19,18,22,20,2017-01-03
BBB,21,20,19,18,22,20,2017-12-29
BBB,21,20,19,18,22,20,2018-01-02
BBB,27,26,25,24,28,20,2018-12-31
CCC,201,200,199,198,202,1000,2017-01-03
CCC,196,195,194,193,197,1000,2017-12-29
CCC,201,200,199,198,202,1000,2018-01-02
CCC,206,205,204,203,207,1000,2018-12-31
DDD,81,80,79,78,82,50,2016-06-01
DDD,51,50,49,48,52,50,2017-01-03
DDD,50,49,48,47,51,50,2017-12-29
DDD,101,100,99,98,102,50,2018-01-02
DDD,104,103,102,101,105,50,2018-12-31
EEE,31,30,29,28,32,7,2018-06-01
ORP,11,10,9,8,12,1,2018-01-02
ORP,6,5,4,3,7,2,2018-12-31
""".splitlines()

EXPECTED_TICKER_STATS = [
    (1, "AAA", 150.0, 50.0, 125.0, 138),
    (2, "BBB", 30.0, 20.0, 26.0, 20),
    (3, "DDD", 28.75, 49.0, 103.0, 50),
    (4, "BBA", 20.0, 36.0, 48.0, 10),
    (5, "CCC", 2.5, 195.0, 205.0, 1000),
    (6, "EEE", 0.0, 30.0, 30.0, 7),
    (7, "ORP", -50.0, 5.0, 10.0, 1),
]

EXPECTED_SECTOR_TRENDS = [
    ("ENERGY", 2016, 50.00, 0.00, 80.00),
    ("ENERGY", 2017, 525.00, -2.25, 123.50),
    ("ENERGY", 2018, 525.00, 2.75, 152.00),
    ("N/A", 2018, 7.00, 0.00, 30.00),
    ("TECH", 2008, 100.00, 0.00, 50.00),
    ("TECH", 2016, 94.29, 10.17, 60.73),
    ("TECH", 2017, 43.33, -5.00, 51.83),
    ("TECH", 2018, 45.17, 25.00, 59.83),
]

EXPECTED_TREND_GROUPS = [
    ("2016: +10%, 2017: -5%, 2018: +25%", "ALPHA, INC.; BETA CORP", 2),
    ("2016: 0%, 2017: -2%, 2018: +3%", "DELTA CO; GAMMA, LTD.", 2),
]
