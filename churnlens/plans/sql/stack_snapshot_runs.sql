-- Two separately built panels, every row kept.
SELECT * FROM ({first})
UNION ALL
SELECT * FROM ({second})
