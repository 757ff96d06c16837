"""paytally: payment-activity analytics on Spark.

Batch jobs turn an archive of JSON payment records into count tables by
year, weekday, hour and user, and answer reports on top of them; live jobs
keep running counters and clock-window counts over the payment topic.

Subpackages:

* ``functions`` - column expressions (record fields, calendar parts);
* ``sources`` - the archive, the topic and stored tables;
* ``operators`` - DataFrame-to-DataFrame building blocks;
* ``plans`` - batch jobs that read a tables folder end to end;
* ``streaming`` - the Structured Streaming jobs.
"""

__version__ = "0.1.0"
