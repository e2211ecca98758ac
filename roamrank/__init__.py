"""roamrank: rank places to live and work remotely, as Spark jobs.

The library turns tables of already-fetched web pages (cost of living, internet
speed, visa access) into scored destination datasets and answers budget,
region, speed and visa questions for one traveller or a whole table of saved
plans.  Every job is a function from DataFrames to a DataFrame; Catalyst plans
the work, and Python runs on executors only to parse HTML.
"""

__version__ = "0.1.0"
