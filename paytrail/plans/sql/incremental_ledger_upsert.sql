-- needs: ledger
SELECT * FROM ledger
