-- Distinct claim rows of the weekly drops 800300 to 800312.
SELECT DISTINCT * FROM rx_claims WHERE fileid BETWEEN 800300 AND 800312
