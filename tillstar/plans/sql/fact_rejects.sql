SELECT feed, tid, productid, rentaltype, units, reason FROM rejects
