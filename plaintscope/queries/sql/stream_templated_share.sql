SELECT * FROM yearly_shares
