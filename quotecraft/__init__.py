"""quotecraft: quote-history analytics for a job shop, as Spark DataFrame jobs.

Given the part numbers on requests for quote (RFQs) and a manufacturer's ERP
extracts (item master, jobs, job costs, sales orders, bills of material), the
library answers, for every quoted part at once: was it built or sold before,
what did it cost after trimming outliers, what did it last sell for, what is
the quote worth and how risky is it, and what is in its bill of materials.

Every job is a lazy DataFrame plan; nothing loops over parts on the driver.
"""

from quotecraft.params import AS_OF, HISTORY_YEARS

__all__ = ["AS_OF", "HISTORY_YEARS"]
