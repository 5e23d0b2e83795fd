"""Every job and report, exposed as a function of (spark, data_dir) that returns one DataFrame.

`data_dir` is a folder of source tables or a state folder, and is never written to. Each job runs in
full but commits to a new scratch folder, so these functions are dry runs. To persist the changes,
call the job in `tillbook.plans` with a `Books` instance that has a state folder.

Each function whose result can be expressed exactly in SQL has an equivalent `.sql` file next to it;
see `tillbook.queries.statements`.
"""

from datetime import datetime

from tillbook.settings import Settings

# Default settings for the query functions.
QUARTER_END_SETTINGS = Settings(run_at=datetime(2025, 3, 31, 23, 59, 59))
